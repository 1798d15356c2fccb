"""Case files delivered inside ZIP archives, read as numbered lines.

Spark lists the archives; only their paths reach Python. Each task opens its
archives straight from storage through Arrow's file systems (local, HDFS, S3),
so an archive never travels through Spark as one binary value and its size is
not limited by a row. A member is read twice as a stream: once to the end,
which makes ``zipfile`` check its CRC, and once to emit its lines in chunks. An
invalid member (bad CRC, damaged data, unsupported compression) or an archive
that is not a ZIP therefore yields no lines at all, only a mark where the caller
asks for it, and memory stays bounded by one chunk of lines. The lines are then spread, so that many tasks parse one large
member.

A member's lines are reported under ``<archive folder>/<member name>``, the path
the file would have had if it had landed unpacked; paths are relative to the
root that was read.
"""

from __future__ import annotations

import lzma
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casetrends.session import fresh_work_dir, ship_package
from casetrends.sources.files import filesystem_for, reading_tasks, relative_path

LINES_CHUNK = 65_536

ZIP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]
)


# What reading a damaged member raises: bad CRC or header, corrupt deflate data
# (zlib), or a method or encryption this reader cannot handle. An error of the
# storage is none of these: it fails the task, so that the read is repeated.
_DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, NotImplementedError, RuntimeError, EOFError, ValueError)


def _member_ok(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> bool:
    try:
        with zf.open(info) as m:
            while m.read(1 << 20):
                pass
        return True
    except _DAMAGED:
        return False


def _member_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo, path: str):
    """Chunks of ``path, line_no, line``; a final newline adds no line."""
    paths, nos, lines = [], [], []
    n = 0
    with zf.open(info) as m:
        for raw in m:
            n += 1
            paths.append(path)
            nos.append(n)
            lines.append(raw[:-1] if raw.endswith(b"\n") else raw)
            if len(lines) >= LINES_CHUNK:
                yield pd.DataFrame({"path": paths, "line_no": nos, "line": lines})
                paths, nos, lines = [], [], []
    if lines:
        yield pd.DataFrame({"path": paths, "line_no": nos, "line": lines})


def _damage_mark(path: str) -> pd.DataFrame:
    return pd.DataFrame({"path": [path], "line_no": [0], "line": [None]})


def _unpack(batches):
    """Lines of every member; one that can't be read, or a whole archive, is marked by a null line 0."""
    for pdf in batches:
        for uri, rel in zip(pdf["uri"], pdf["rel"]):
            folder = rel.rsplit("/", 1)[0] + "/" if "/" in rel else ""
            fs, p = filesystem_for(uri)
            with fs.open_input_file(p) as f:
                try:
                    zf = zipfile.ZipFile(f)
                except _DAMAGED:
                    yield _damage_mark(rel)
                    continue
                with zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        if not _member_ok(zf, info):
                            yield _damage_mark(folder + info.filename)
                            continue
                        yield from _member_lines(zf, info, folder + info.filename)


def archive_lines(archives: DataFrame, root: str, marks: bool = False) -> DataFrame:
    """``path, line_no, line`` of every member of the archives listed in ``archives``.

    ``archives`` has the ``path`` and ``length`` of a ``binaryFile`` listing under
    ``root``; its ``content`` is never read. ``line`` is the member's raw bytes
    without the newline. With ``marks``, a member or archive that can't be read
    has one row with line number 0 and no line.
    """
    lines = _unpacked(archives, root)
    return (lines if marks else lines.where("line_no > 0")).hint("rebalance")


def _unpacked(archives: DataFrame, root: str) -> DataFrame:
    ship_package(archives.sparkSession)
    listed = archives.select(F.col("path").alias("uri"), relative_path("path", root).alias("rel"))
    # Small archives are read several to a task. A fixed count keeps adaptive execution
    # from packing the tiny path rows, and with them every archive, into one.
    n, size = archives.agg(F.count("*"), F.sum("length")).first()
    n = reading_tasks(archives.sparkSession, n, size or 0)
    return listed.repartition(n, F.col("uri")).mapInPandas(_unpack, ZIP_LINE_SCHEMA)


def list_archives(spark: SparkSession, root: str, glob: str = "*.zip") -> DataFrame:
    """The archives under ``root`` (recursively) matching ``glob``, as a ``binaryFile`` listing."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )


def read_zip_lines(spark: SparkSession, root: str, glob: str = "*.zip") -> DataFrame:
    """``path, line_no, line`` of every member of every archive under ``root``.

    The lines are kept as a table in the shared work folder: whoever binds them to columns
    reads them several times, and the archives are unpacked only once.
    """
    unpacked = fresh_work_dir(spark, "unpacked_lines")
    lines = _unpacked(list_archives(spark, root, glob), root).where("line_no > 0")
    # Short row groups let many tasks read what one task has unpacked.
    lines.write.option("parquet.block.size", 16 * 1024 * 1024).parquet(unpacked)
    return spark.read.schema(ZIP_LINE_SCHEMA).parquet(unpacked)
