"""Mixing sources to target weights by entropy balancing.

Each document starts with one copy.  Its expected copies are tilted exponentially
by its size, between none and two, so that each source yields its target number of
words while the rates stay as close to one as they can.  The tilt of each source
solves a convex dual problem by Newton steps over counts of documents per size.
Rates are then rounded to whole copies, largest documents first, each rounding
taking up the error of those before.

Everything is DataFrame and SQL work.  Documents meet only as counts per source
and size, so a source that holds a third of all rows is no larger than others.
Reruns on the same rows give the same copies.  Null texts have size 0, and a null
source is a source of its own, in last place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.llm.tables import kept, read_table

WEIGHTS = (5, 2, 1)  # given to the sources in turn
SHARE = 1.5  # words of the mix per word of the input
MOST = 2  # copies of a document
SLOTS = 256  # pieces in which documents of one source and size are numbered

_SPACES = r"' \t\n\u000b\u000c\r'"
WORDS = (
    f"if(btrim(coalesce(_text, ''), {_SPACES}) = '', 0L,"
    rf" cast(size(split(btrim(_text, {_SPACES}), '[\\x20\\x09-\\x0D]+')) as bigint))"
)
# Expected copies when 0, 1 and 2 copies have weights 1, e^t and e^2t, and their variance.
TILT = "least(60D, greatest(-60D, tilt * size / mean_size))"
RATE = f"(exp({TILT}) + 2 * exp(2 * {TILT})) / (1 + exp({TILT}) + exp(2 * {TILT}))"
SPREAD = f"((exp({TILT}) + 4 * exp(2 * {TILT})) / (1 + exp({TILT}) + exp(2 * {TILT})) - pow({RATE}, 2))"


def source_targets(cells: DataFrame) -> DataFrame:
    """Words wanted from each source: shares by weight, none above ``MOST`` times the source's size.

    What sources at their limit cannot give is shared again among the others.
    There is one row per source, so ordering them in one place is cheap.
    """
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(turn, F.lit(len(WEIGHTS))) + 1))
    sources = sources.withColumn("most", MOST * F.col("source_size"))
    # Limits are met in order of limit per weight; the rest share what is left.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    wanted = SHARE * F.sum("source_size").over(everything)
    earlier = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("full", F.col("weight") * (wanted - earlier) >= F.col("most") * later)
    left = wanted - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * left / open_weight)
    mean = F.greatest(F.lit(1.0), F.col("source_size") / F.col("docs"))
    return sources.select("source", "source_size", target.alias("target"), "full", mean.alias("mean_size"))


def balance(spark: SparkSession, cells: DataFrame, targets: DataFrame, tolerance: float = 1e-4, steps: int = 40) -> DataFrame:
    """``targets`` with the ``tilt`` of each source, by Newton steps kept between known bounds."""
    state = targets.withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e4), "high": F.lit(1e4)})
    for _ in range(steps):
        met = cells.join(state, cells.source.eqNullSafe(state.source)).drop(cells.source)
        sums = met.groupBy(*state.columns).agg(
            F.sum(F.expr(f"docs * size * {RATE}")).alias("taken"), F.sum(F.expr(f"docs * size * size / mean_size * {SPREAD}")).alias("slope")
        )
        above = F.col("taken") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.expr("try_divide(taken - target, slope)")
        middle = (F.col("low") + F.col("high")) / 2
        done = F.col("full") | (F.abs(F.col("taken") - F.col("target")) <= tolerance * F.col("target"))
        state = sums.withColumn("done", done).withColumns({"low": low, "high": high}).withColumn("step", step).withColumn("middle", middle)
        tilt = F.when(F.col("done"), F.col("tilt")).when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step")).otherwise(F.col("middle"))
        state = kept(spark, state.withColumn("tilt", tilt).select(*targets.columns, "tilt", "low", "high", "done"), "tilts")
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    return state.select(*targets.columns, "tilt")


def whole_copies(cells: DataFrame, tilted: DataFrame) -> DataFrame:
    """Copies to take of all documents of each source and size, together.

    Each source's sizes, of which there are few compared with documents, are
    gone through from the largest; every size makes up for earlier roundings.
    """
    rate = F.when(F.col("full"), F.lit(float(MOST))).otherwise(F.expr(RATE))
    rated = cells.join(tilted, cells.source.eqNullSafe(tilted.source)).drop(cells.source).withColumn("rate", rate)
    listed = rated.groupBy("source", "source_size", "target").agg(
        F.sort_array(F.collect_list(F.struct("size", "docs", "rate")), asc=False).alias("cells")
    )
    rounded = F.expr(f"""
        aggregate(cells, struct(0D as error, array(struct(0L as size, 0L as docs, 0L as copies)) as done), (state, c) ->
          transform(array(greatest(0L, least({MOST} * c.docs, cast(round(c.docs * c.rate + if(c.size = 0, 0D, state.error / c.size)) as bigint)))),
            n -> struct(state.error + (c.docs * c.rate - n) * c.size as error,
                        concat(state.done, array(struct(c.size as size, c.docs as docs, n as copies))) as done))[0],
          state -> slice(state.done, 2, size(state.done)))""")
    return listed.select("source", "source_size", "target", F.inline(rounded))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: id, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` to take."""
    spark = docs.sparkSession
    sized = docs.select(F.col(quote_identifier(doc_id)).alias("doc_id"), F.col(quote_identifier(source)).alias("source"), F.col(quote_identifier(text)).alias("_text"))
    sized = sized.select("doc_id", "source", F.expr(WORDS).alias("size"), F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot"))
    sized = kept(spark, sized, "sizes")
    cells = kept(spark, sized.groupBy("source", "size").agg(F.count("size").alias("docs")), "size-counts")
    copies = whole_copies(cells, balance(spark, cells, source_targets(cells)))
    # Number the documents of a cell slot by slot; the first ones take the odd copies.
    slots = sized.groupBy("source", "size", "slot").agg(F.count("size").alias("held"))
    before = F.sum("held").over(Window.partitionBy("source", "size").orderBy("slot")) - F.col("held")
    cell = slots.withColumn("before", before).alias("s").join(
        copies.alias("c"), F.expr("s.source <=> c.source and s.size = c.size")
    ).select("s.source", "s.size", "slot", "before", "docs", "copies", "source_size", "target")
    numbered = sized.withColumn("n", F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy(F.xxhash64("doc_id", "slot"), "doc_id")))
    placed = numbered.alias("d").join(cell.alias("c"), F.expr("d.source <=> c.source and d.size = c.size and d.slot = c.slot"))
    own = F.expr("copies div docs + if(before + n <= copies % docs, 1, 0)")
    return placed.select("doc_id", "d.source", "d.size", "source_size", "target", own.alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes from each: words, repeats counted, beside its source's size and target."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
