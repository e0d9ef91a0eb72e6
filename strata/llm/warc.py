"""Web captures in WARC archives, and their assembly back into one row per capture.

Each capture is a request, a response and a metadata record.  The latter two name
the request's record id in WARC-Concurrent-To.  A payload of at least 100 bytes that
an earlier page has too is not stored again: a revisit record refers to that page's
response.  A null page is an empty payload.  Every row is a capture of its own, so a
row given twice gives two; rows of one id are expected to hold the same page.

Records are text, so Spark's text writer makes the archives; the blank lines that
end a record are its line separator.  Reading parses records by their length.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.llm.tables import kept, read_table
from strata.sources.storage import fresh_dir

ARCHIVE_BYTES = 64 << 20  # of payload in each archive, about
LEAST_BYTES = 100  # of a payload that a revisit may stand for

_RECORD = """concat('WARC/1.0\\r\\nWARC-Type: {type}\\r\\nWARC-Record-ID: <urn:page:', capture, ':{name}>\\r\\n',
 'WARC-Date: 1970-01-01T00:00:00Z\\r\\nWARC-Target-URI: ', address, '\\r\\n', {more}, 'Content-Type: {content}\\r\\nContent-Length: ',
 octet_length({block}), '\\r\\n\\r\\n', {block})"""


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write three records for each page to compressed archives under ``path``; other columns are ignored.

    Rows without an id are left out.  Only ids and digests are grouped; pages are
    shuffled once, by ranges of ids, into archives of bounded size.
    """
    given = pages.select(
        F.col(quote_identifier(page_id)).cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(quote_identifier(url)), F.lit("")), r"[\r\n]", " ").alias("address"),
        F.coalesce(F.col(quote_identifier(html)), F.lit("")).alias("payload"),
    ).where("page_id is not null")
    total = given.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    digests = given.select("page_id", F.sha2(F.col("payload").cast("binary"), 256).alias("digest"), F.octet_length("payload").alias("bytes"))
    firsts = digests.where(f"bytes >= {LEAST_BYTES}").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeats = digests.join(firsts.where("n > 1").drop("n"), "digest").where("page_id <> first").select("page_id", "first").distinct()
    # Pages and what they repeat are shuffled together, once, and near their neighbours, which are often alike and compress well.
    marks = kept(pages.sparkSession, repeats, "repeated-pages").selectExpr("page_id", "cast(null as string) as address", "cast(null as string) as payload", "first")
    rows = given.withColumn("first", F.lit(None).cast("long")).unionByName(marks).repartitionByRange(1 + total // ARCHIVE_BYTES, "page_id")
    one_page = Window.partitionBy("page_id")
    known = rows.withColumn("first", F.max("first").over(one_page)).where("payload is not null")
    copy = F.row_number().over(one_page.orderBy("page_id"))
    known = known.withColumn("capture", F.concat("page_id", F.when(copy > 1, F.concat(F.lit("."), copy)).otherwise("")))
    known = known.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256)).withColumns({
        "request": F.expr("concat('GET ', address, ' HTTP/1.1\\r\\n\\r\\n')"),
        "header": F.expr("concat('HTTP/1.1 200 OK\\r\\nContent-Type: text/html; charset=utf-8\\r\\nContent-Length: ', octet_length(payload), '\\r\\n\\r\\n')"),
        "note": F.expr("concat('payload-bytes: ', octet_length(payload), '\\r\\n')"),
    })
    with_request = "'WARC-Concurrent-To: <urn:page:', capture, ':request>\\r\\n'"
    digest = with_request + ", 'WARC-Payload-Digest: sha256:', digest, '\\r\\n'"
    record = lambda **parts: _RECORD.format(**parts)
    http = "application/http; msgtype="
    response = record(type="response", name="response", more=digest, content=http + "response", block="concat(header, payload)")
    refers = digest + ", 'WARC-Refers-To: <urn:page:', first, ':response>\\r\\n'"
    revisit = record(type="revisit", name="revisit", more=refers, content=http + "response", block="header")
    records = F.array(
        F.expr(record(type="request", name="request", more="''", content=http + "request", block="request")),
        F.expr(f"if(first is null, {response}, {revisit})"),
        F.expr(record(type="metadata", name="metadata", more=with_request, content="application/warc-fields", block="note")),
    )
    known.select(F.explode(records)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def parse_records(archive: Iterator[bytes] | io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def read_records(spark: SparkSession, path: str, blocks: bool = True) -> DataFrame:
    """Every record of the archives under ``path``: its named fields and, if wanted, its block.

    Size and SHA-256 of a response's payload are taken from the payload itself.
    """
    names = ["warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri"]
    columns = ["type", "id", "concurrent_to", "refers_to", "uri", "digest", "payload_bytes", "block"]
    types = [pa.string()] * 6 + [pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    payload = block.partition(b"\r\n\r\n")[2] if fields["warc-type"] == "response" else None
                    found = (None, None) if payload is None else (hashlib.sha256(payload).hexdigest(), len(payload))
                    rows.append((*map(fields.get, names), *found, block if blocks else None))
                    held += len(block)
                    if held > 8 << 20 or len(rows) >= 5000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    schema = "type string, id string, concurrent_to string, refers_to string, uri string, digest string, payload_bytes long, block binary"
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content").mapInArrow(read, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``request``, ``response`` (or revisit) and ``metadata`` records.

    A revisit gets size and digest of the payload from the response it refers to.
    ``records`` is read several times, so it should be a stored table.
    """
    responses, revisits = records.where("type = 'response'"), records.where("type = 'revisit'").drop("digest", "payload_bytes")
    originals = responses.select(F.col("id").alias("original"), "digest", "payload_bytes")
    answers = responses.unionByName(revisits.join(originals, F.col("refers_to") == F.col("original"), "left").drop("original"))
    part = lambda df, name: df.select(F.coalesce("concurrent_to", "id").alias("capture"), F.struct(*records.columns).alias(name))
    answered = part(records.where("type = 'request'"), "request").join(part(answers, "response"), "capture")
    return answered.join(part(records.where("type = 'metadata'"), "metadata"), "capture", "left")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: payload size and digest, and what each revisit refers to."""
    path = fresh_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    number = lambda column: F.split(column, "[:.]")[2].cast("long")
    return assemble_captures(kept(spark, read_records(spark, path, blocks=False), "records")).select(
        number(F.col("response.id")).alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number(F.col("response.refers_to")).alias("refers_to"),
    )
