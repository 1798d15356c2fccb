"""Files on storage as DataFrames of lines, and lines written back as files.

Reading: ``binaryFile`` lists the files (their content is never loaded into a
row); each task then opens one piece of a file from storage by path and streams it in
blocks, splitting lines with ``bytes.split`` and emitting numbered chunks, so
neither the file's size nor the task's memory limits how large a case file may
be. The lines are then rebalanced, so parsing one large file is spread over
many tasks.

Writing: the lines of each file are brought together by a shuffle on the file
name, sorted within their partition and streamed to storage by a pandas task
that holds one batch of lines at a time. Each file is first written under a
temporary name and then moved over the final name, so a retried task or a
repeated run replaces the file whole.
"""

from __future__ import annotations

import os
import re
import uuid
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filesystem_for(uri: str):
    """The Arrow file system and in-system path for a path or URI."""
    import pyarrow.fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:") :]
    if "://" not in uri:
        return pafs.LocalFileSystem(), os.path.abspath(uri)
    if uri.startswith("s3a://") or uri.startswith("s3n://"):
        uri = "s3://" + uri.split("://", 1)[1]
    return pafs.FileSystem.from_uri(uri)


def _without_scheme(uri: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", uri).rstrip("/")


def relative_path(path_col: str, root: str):
    """The part of a listed file's path after ``root``, scheme and host ignored."""
    return F.regexp_replace(F.col(path_col), "^.*?" + re.escape(_without_scheme(root)) + "/", "")


def _hadoop(uri: str):
    """Spark's Hadoop file system and path for ``uri`` when this is the driver, else None.

    Driver-side listing goes through the file systems and credentials the
    cluster configured for Spark, and resolves a path without scheme against
    the default file system as ``spark.read`` does.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    if sc is None:
        return None
    jpath = sc._jvm.org.apache.hadoop.fs.Path(uri)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def path_exists(uri: str) -> bool:
    h = _hadoop(uri)
    if h is not None:
        fs, p = h
        return bool(fs.exists(p))
    import pyarrow.fs as pafs

    fs, p = filesystem_for(uri)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_dirs(uri: str) -> list[str]:
    """Names of the folders directly under ``uri``; empty when it does not exist."""
    h = _hadoop(uri)
    if h is not None:
        fs, p = h
        if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
    import pyarrow.fs as pafs

    fs, p = filesystem_for(uri)
    if fs.get_file_info(p).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(p, recursive=False))
    return sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)


def write_small_file(uri: str, data: bytes) -> None:
    """Writes ``data`` as the file ``uri``, replacing it; for sidecars and markers."""
    h = _hadoop(uri)
    if h is not None:
        fs, p = h
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        return
    fs, p = filesystem_for(uri)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(p) as out:
        out.write(data)


def replace_small_file(uri: str, data: bytes) -> None:
    """Writes ``data`` as the file ``uri`` so that a reader finds the old file or the new one, never part of one."""
    from pyspark import SparkContext

    partial = f"{uri}.{uuid.uuid4().hex}.tmp"
    write_small_file(partial, data)
    jvm = SparkContext._active_spark_context._jvm
    _, source = _hadoop(partial)
    _, target = _hadoop(uri)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), SparkContext._active_spark_context._jsc.hadoopConfiguration())
    options = SparkContext._active_spark_context._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(source, target, options)


def read_small_file(uri: str) -> bytes:
    """The bytes of the file ``uri``; for sidecars and markers."""
    h = _hadoop(uri)
    if h is not None:
        fs, p = h
        stream = fs.open(p)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()
    fs, p = filesystem_for(uri)
    with fs.open_input_file(p) as f:
        return f.read()


LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]
)
_BLOCK_BYTES = 64 * 1024 * 1024

# A landed file is read in pieces of at most this size.
SPLIT_BYTES = 256 * 1024 * 1024

# Small files are read together, up to about this size by one task.
TASK_BYTES = 32 * 1024 * 1024


def reading_tasks(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """How many tasks read ``n_files`` files or pieces of ``n_bytes`` in all: enough for every core, and never more than files."""
    return max(min(n_files, max(4 * spark.sparkContext.defaultParallelism, -(-n_bytes // TASK_BYTES))), 1)


def _lines_from(stream, path: str, begin: int, end: int, before: int):
    """Chunks of ``path, line_no, line`` of the lines that start at bytes ``begin`` to ``end``.

    ``before`` is the number of newlines ahead of ``begin``. A line that starts earlier belongs to the piece before;
    the last one is read to its end.
    """
    n, rest, at = before, b"", max(begin - 1, 0)
    stream.seek(at)
    inside = begin == 0
    while at < end:
        block = stream.read(min(_BLOCK_BYTES, end - at))
        if not block:
            break
        first = 0
        if not inside:
            newline = block.find(b"\n")
            if newline >= 0:
                inside, first = True, newline + 1
                n += at + newline >= begin
        at += len(block)
        if inside:
            parts = (rest + block[first:]).split(b"\n")
            rest = parts.pop()
            if parts:
                yield pd.DataFrame({"path": path, "line_no": range(n + 1, n + 1 + len(parts)), "line": parts})
                n += len(parts)
    if rest:
        while (block := stream.read(1 << 16)) and b"\n" not in block:
            rest += block
        yield pd.DataFrame({"path": [path], "line_no": [n + 1], "line": [rest + block.split(b"\n")[0]]})


def _read_pieces(split_bytes: int):
    def read(batches):
        for pdf in batches:
            for uri, rel, begin, before in zip(pdf["uri"], pdf["rel"], pdf["begin"], pdf["before"]):
                fs, p = filesystem_for(uri)
                with fs.open_input_file(p) as f:
                    yield from _lines_from(f, rel, begin, begin + split_bytes, before)

    return read


def _count_newlines(split_bytes: int):
    def count(batches):
        for pdf in batches:
            found = []
            for uri, begin in zip(pdf["uri"], pdf["begin"]):
                fs, p = filesystem_for(uri)
                with fs.open_input_file(p) as f:
                    f.seek(begin)
                    left, n = split_bytes, 0
                    while left and (block := f.read(min(_BLOCK_BYTES, left))):
                        left, n = left - len(block), n + block.count(b"\n")
                found.append(n)
            yield pd.DataFrame({"uri": pdf["uri"], "begin": pdf["begin"], "n": found})

    return count


def listed_file_lines(listing: DataFrame, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``path, line_no, line`` of the files in a ``binaryFile`` listing under ``root``.

    Only the ``path`` and ``length`` of ``listing`` are used. Files are read straight from storage, long ones in pieces
    of ``split_bytes`` and small ones several to a task. The newlines of each piece of a longer file are counted first, so that all its
    pieces number their lines at once; shorter files are read once. ``line`` holds the raw bytes without the newline.
    """
    from casetrends.session import ship_package

    ship_package(listing.sparkSession)
    begins = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("length") - 1, F.lit(0)).cast("bigint"), F.lit(split_bytes).cast("bigint"))
    pieces = listing.select(F.col("path").alias("uri"), relative_path("path", root).alias("rel"), "length", F.explode(begins).alias("begin"))
    n, longest, size = pieces.agg(F.count("*"), F.max("length"), F.sum(F.least(F.col("length") - F.col("begin"), F.lit(split_bytes)))).first()
    # A fixed count keeps adaptive execution from packing the tiny path rows,
    # and with them all files, into one task.
    n = reading_tasks(listing.sparkSession, n, size or 0)
    pieces = pieces.repartition(n, "uri", "begin")
    if (longest or 0) > split_bytes:
        counts = pieces.where(F.col("length") > split_bytes).select("uri", "begin").mapInPandas(_count_newlines(split_bytes), "uri string, begin bigint, n bigint")
        ahead = Window.partitionBy("uri").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.select("uri", "begin", F.sum("n").over(ahead).alias("before"))
        pieces = pieces.join(counts, ["uri", "begin"], "left").repartition(n, "uri", "begin")
    else:
        pieces = pieces.withColumn("before", F.lit(0))
    pieces = pieces.select("uri", "rel", "begin", F.coalesce("before", F.lit(0)).cast("bigint").alias("before"))
    return pieces.mapInPandas(_read_pieces(split_bytes), LINE_SCHEMA).hint("rebalance")


def read_landed_files(spark: SparkSession, path: str, glob: str = "*.csv", recursive: bool = True) -> DataFrame:
    """``path, line_no, line`` for every line of every matching file under ``path``.

    ``path`` is relative to ``path``; ``line`` is the line's raw (Latin-1) bytes
    without its newline; a carriage return before the newline is kept for the
    parser to drop.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
        .select("path", "length")
    )
    return listed_file_lines(listing, path)


def _write_partition(root: str, encoding: str):
    def write(batches):
        fs, base = filesystem_for(root)
        written, counts = [], []
        cur, out, tmp, n = None, None, None, 0

        def finish():
            if out is None:
                return
            out.close()
            final = f"{base}/{cur}"
            fs.move(tmp, final)
            written.append(cur)
            counts.append(n)

        for pdf in batches:
            for f, rows in groupby(zip(pdf["file"], pdf["line"]), itemgetter(0)):
                if f != cur:
                    finish()
                    cur, n = f, 0
                    final = f"{base}/{cur}"
                    fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                    tmp = f"{final}.{uuid.uuid4().hex}.tmp"
                    out = fs.open_output_stream(tmp)
                data = [line if isinstance(line, (bytes, bytearray)) else str(line).encode(encoding) for _, line in rows]
                out.write(b"\n".join(data) + b"\n")
                n += len(data)
        finish()
        yield pd.DataFrame({"file": pd.Series(written, dtype=object), "n_lines": pd.Series(counts, dtype="int64")})

    return write


def write_line_files(lines: DataFrame, root: str, encoding: str = "utf-8") -> DataFrame:
    """Writes each ``file`` of ``lines`` (``file, line_no, line``) to ``root/file``.

    Lines are written in ``line_no`` order, each followed by a newline; an
    existing file of that name is replaced. Returns ``file, n_lines`` once the
    caller runs it; :func:`run_writes` does so and returns the totals.
    """
    from casetrends.session import ship_package

    ship_package(lines.sparkSession)
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("n_lines", T.LongType())])
    return (
        lines.select("file", "line_no", "line")
        .repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "line")
        .mapInPandas(_write_partition(root, encoding), schema)
    )


def run_writes(status: DataFrame) -> tuple[int, int]:
    """Runs a file-writing plan; returns the number of files and of lines written."""
    row = status.agg(F.count(F.lit(1)), F.sum("n_lines")).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_line_files(spark: SparkSession, root: str, glob: str = "*/*.csv") -> DataFrame:
    """``file, line_no, line`` of files under ``root``; ``file`` is the folder and file name.

    Each file is read whole, which suits exports: one line per calendar day.
    """
    text = spark.read.text(f"{root.rstrip('/')}/{glob}", wholetext=True)
    return (
        text.select(
            F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file"),
            F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"),
        )
        .select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    )


def read_written_files(spark: SparkSession, root: str, status: DataFrame) -> DataFrame:
    """Runs the writing plan ``status`` and reads back exactly the files it wrote.

    Returns ``file, line_no, line`` with ``file`` relative to ``root``. The list
    of written names holds one entry per file, never per line.
    """
    names = sorted(r[0] for r in status.select("file").collect())
    schema = "file string, line_no bigint, line string"
    if not names:
        return spark.createDataFrame([], schema)
    base = root.rstrip("/")
    text = spark.read.text([f"{base}/{n}" for n in names], wholetext=True)
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
    return (
        text.select(rel.alias("file"), F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"))
        .select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    )
