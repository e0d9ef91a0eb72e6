"""Where jobs write: the shared folder named by the session, and file-system helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Every executor can reach it, so tables written there survive the loss of
    any one machine.  It is read from the session, never invented.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


# Folders named since temporary_folders began, if it is in use.
_named: ContextVar[list[str] | None] = ContextVar("named_folders", default=None)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of ``name``."""
    path = f"{shared_dir(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
    if _named.get() is not None:
        _named.get().append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that fresh_dir names inside the block at its end.

    For jobs with large intermediate tables.  Results must have been written to a
    folder named before the block.
    """
    before = _named.set([])
    try:
        yield
    finally:
        named = _named.get()
        _named.reset(before)
        for path in named:
            delete_path(spark, path)


def file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (files are ignored); [] if it is absent.

    A metadata listing on the driver: it returns folder names, never data.
    """
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(hpath)
        if s.isDirectory()
    )


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Names and bytes of the data files that lie directly in ``path``, without hidden ones."""
    fs, hpath = file_system(spark, path)
    files = {s.getPath().getName(): s.getLen() for s in fs.listStatus(hpath) if s.isFile()}
    return {name: size for name, size in files.items() if name[0] not in "_."}


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (such as a commit record) through the Hadoop file system."""
    fs, hpath = file_system(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (staging output)."""
    fs, hpath = file_system(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = file_system(spark, src)
    _, d = file_system(spark, dst)
    return bool(fs.rename(s, d))
