"""Dealing documents into shards of nearly equal bytes whose documents are alike.

The documents are points in a space of metadata columns. The space is split
like a k-d tree: each part is cut along its widest column, at the value below
which lies the share of bytes its lower shards should get, until every part is one shard.
The cuts of a level are found for all its parts at once by counting bytes in ever
finer intervals, so only a bounded number of sums reaches the driver, and a
value that very many documents share is cut through by their hashes. Each
document carries the number of its part, by which it looks up where to cut. All
work is in SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrends.llm.scratch import discard, stored
from casetrends.operators.sizing import broadcast_if_small

# The range in which a cut lies is counted in up to 2^8 intervals, fewer when so many parts are cut that
# more than about 2^17 sums would reach the driver.
BUCKET_BITS, SUM_BITS = 8, 17

# A cut may miss its place by this share of a shard's bytes, which saves further counting.
TOLERANCE = 1e-3

# Rows that are numbered in one task, on average.
ROWS_PER_RUN = 100_000

_FARTHEST = 1 << 61  # Codes stay within it on both sides, so that their differences fit 64 bits.


@dataclass
class _Part:
    """A part of the space: the shards it will hold, and the range in which its cut is sought.

    The lower side of a cut are the rows whose code in column ``key`` is below ``value``, or is ``value`` with a hash up to ``edge``.
    """

    first: int
    shards: int
    key: int = 0
    low: int = 0
    high: int = 0
    wanted: float = 0.0
    tied: bool = False
    value: int = 0
    edge: int = -1
    shift: int = 0

    def tie(self, value: int) -> None:
        """Goes on by hash among the rows that share ``value`` in the column being cut."""
        self.tied, self.value, self.low, self.high = True, value, 0, _FARTHEST - 1

    def narrow(self, bucket: int, size: int, rows: int, tolerance: float) -> bool:
        """Goes on in the bucket where the cut lies, or, where that is fine enough, makes the cut and returns True."""
        low = self.low + (bucket << self.shift)
        high = min(self.high, low + (1 << self.shift) - 1)
        if size <= tolerance or rows == 1 or (low >= high and self.tied):
            # The bucket goes to the side that it fits better.
            last = high if 2 * self.wanted >= size else low - 1
            if self.tied:
                self.edge = last
            else:
                self.value = last + 1
            return True
        if low >= high:
            self.tie(low)
        else:
            self.low, self.high = low, high
        return False


def _ranked(points: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``points`` with the texts of ``column`` as integers in the same order, whatever their length, and the stored ranks; null is -1."""
    texts = points.select(F.col(column).alias("v")).where("v is not null").distinct()
    ranks = stored(texts.repartitionByRange("v").sortWithinPartitions("v").select("v", F.monotonically_increasing_id().alias("rank")), "sharding-ranks")
    found = points.join(broadcast_if_small(ranks), points[column] == ranks["v"], "left")
    return found.withColumn(column, F.coalesce("rank", F.lit(-1))).drop("v", "rank"), ranks


def _by_part(values: Mapping[int, int | bool]) -> Column:
    """The value of each row's part; null for parts that have none."""
    kinds = {int: "bigint", bool: "boolean"}
    kind = kinds[type(next(iter(values.values())))]
    listed = ",".join(str(values.get(k, "null")) for k in range(max(values) + 1))
    return F.expr(f"get(cast(array({listed}) as array<{kind}>), part)")


def _cut(points: DataFrame, parts: list[_Part], keys: list[str], tolerance: float) -> DataFrame:
    """``points`` after every part is cut in two, at the place below which about ``wanted`` of its bytes lie."""
    code = F.get(F.array(*keys), _by_part({p.first: p.key for p in parts}).cast("int"))
    todo = {p.first: p for p in parts}
    while todo:
        bits = max(1, min(BUCKET_BITS, SUM_BITS - len(todo).bit_length()))
        for p in todo.values():
            p.shift = max(0, (p.high - p.low).bit_length() - bits)
        low, high, shift, tied, value = (_by_part({p.first: getattr(p, name) for p in todo.values()}) for name in ("low", "high", "shift", "tied", "value"))
        sought = points.select("part", "size", "h", code.alias("code"), low.alias("low"), high.alias("high"), shift.cast("int").alias("shift"), tied.alias("tied"), value.alias("value"))
        sought = sought.where("not tied or code = value").withColumn("at", F.expr("if(tied, h, code)")).where("at between low and high")
        sums = sought.groupBy("part", F.expr("shiftright(at - low, shift)").alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        counted: dict[int, list] = {}
        for row in sums.collect():
            counted.setdefault(row["part"], []).append((row["bucket"], row["size"], row["n"]))
        for first, buckets in counted.items():
            for bucket, size, n in sorted(buckets):
                if size >= todo[first].wanted:
                    break
                todo[first].wanted -= size
            if todo[first].narrow(bucket, size, n, tolerance):
                del todo[first]
    value, edge, upper = (_by_part(x) for x in ({p.first: p.value for p in parts}, {p.first: p.edge for p in parts}, {p.first: p.first + p.shards // 2 for p in parts}))
    is_upper = (code > value) | ((code == value) & (F.col("h") > edge))
    return points.withColumn("part", F.when(is_upper, upper.cast("int")).otherwise(F.col("part")))


def shard_documents(docs: DataFrame, shards: int, id_col="doc_id", text_col="text", dimensions: Sequence[str] = ("lang", "source", "doc_id")) -> DataFrame:
    """Puts every document into one of ``shards`` shards of nearly equal size.

    A document's size is the UTF-8 bytes of its text plus 8; null has no bytes. ``dimensions`` are the metadata
    columns that the space is made of. Returns one row per input row: ``id_col``, ``size``, ``text_crc32``, ``shard``
    (from 0) and ``slot``, the row's place in its shard, without gaps from 0. Repeated rows are placed one by one,
    though equal rows stay in one shard. With fewer rows than shards some shards are empty.
    """
    kinds = dict(docs.dtypes)
    keys = [f"k{i}" for i in range(len(dimensions))]
    numbers = {k for d, k in zip(dimensions, keys) if kinds[d] in ("tinyint", "smallint", "int", "bigint")}
    data = F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))
    codes = [
        F.greatest(F.lit(-_FARTHEST), F.least(F.lit(_FARTHEST), F.coalesce(F.col(d).cast("bigint"), F.lit(-1)))).alias(k) if k in numbers else F.col(d).cast("string").alias(k)
        for d, k in zip(dimensions, keys)
    ]
    points = docs.select(F.col(id_col).alias("id"), (F.octet_length(data) + F.lit(8)).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"), *codes)
    points = stored(points.select("*", F.shiftrightunsigned(F.xxhash64("id", "text_crc32"), 3).alias("h"), F.lit(0).alias("part")), "sharding-points")
    unused = [points]
    for k in keys:
        if k not in numbers:
            points, ranks = _ranked(points, k)
            unused.append(ranks)
    ends = [f(k).alias(f"{n}_{k}") for k in keys for n, f in (("low", F.min), ("high", F.max))]
    whole: dict[str, int] = {}
    total = rows = 0
    todo = [_Part(0, shards)]
    while todo:
        points = stored(points, "sharding-points")
        discard(*unused)
        unused = [points]
        spans = {r.part: r for r in points.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n"), *ends).collect()}
        if not whole and spans:
            total, rows = spans[0].size, spans[0].n
            whole = {k: max(1, spans[0][f"high_{k}"] - spans[0][f"low_{k}"]) for k in keys}
        todo = [p for p in todo if p.shards > 1 and p.first in spans]
        for p in todo:
            span = spans[p.first]
            p.key = max(range(len(keys)), key=lambda i: (span[f"high_{keys[i]}"] - span[f"low_{keys[i]}"]) / whole[keys[i]])
            p.low, p.high = span[f"low_{keys[p.key]}"], span[f"high_{keys[p.key]}"]
            p.wanted = span["size"] * (p.shards // 2) / p.shards
            if p.low == p.high:
                p.tie(p.low)
        if todo:
            points = _cut(points, todo, keys, TOLERANCE * total / shards)
            todo = [half for p in todo for half in (_Part(p.first, p.shards // 2), _Part(p.first + p.shards // 2, p.shards - p.shards // 2))]
    placed = points.select("id", "size", "text_crc32", "h", F.col("part").alias("shard"), F.pmod(F.xxhash64("h", "size"), F.lit(rows // ROWS_PER_RUN // shards + 1)).alias("run"))
    runs = placed.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.join(runs.select("shard", "run", before.alias("before")), ["shard", "run"])
    slot = F.col("before") + F.row_number().over(Window.partitionBy("shard", "run").orderBy("h", "id", "size")) - 1
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.cast("bigint").alias("slot"))


def sharded_documents(docs: DataFrame, shards: int, id_col="doc_id", text_col="text", **options) -> DataFrame:
    """``docs`` with the ``shard`` that :func:`shard_documents` gives each row. A column of that name is replaced."""
    places = shard_documents(docs, shards, id_col, text_col, **options).select(F.col(id_col).alias("_id"), F.col("text_crc32").alias("_crc"), F.col("shard").alias("_shard")).distinct()
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.crc32(F.coalesce(F.encode(text_col, "UTF-8"), F.lit(b""))) == F.col("_crc"))
    columns = [c for c in docs.columns if c != "shard"]
    return docs.join(broadcast_if_small(stored(places, "document-shards")), same).select(*columns, F.col("_shard").alias("shard"))
