"""How the tokens of two tokenizers correspond on a whole corpus.

Equal texts are brought together first, so each distinct text is encoded and
aligned once and counts as often as it occurs. Two tokens are linked when no
place at which both tokenizers end a token separates them. How many documents
link a pair of ids is counted over the corpus, and each document is measured by
those counts.

Neither tokenizer joins characters across a single space between two words, so a
text is encoded in such parts, and a part that comes again is looked up. The
tokenizers are read once and sent to the tasks; no file is needed there.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.llm.scratch import stored
from casetrends.session import ship_package

# Id pairs whose counts are sent to the tasks at once. Their number is bounded by the two vocabularies.
PAIRS_AT_ONCE = 8_000_000

# Parts of texts whose tokens a task remembers; then it starts afresh.
REMEMBERED = 500_000

# A single space between two characters that no Unicode version counts as white space.
_BETWEEN_WORDS = re.compile("(?<=[!-~\u00a1-\u167f]) (?=[!-~\u00a1-\u167f])")


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE (``tokenizers`` JSON) and a piece model (``sentencepiece``), given as file contents."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        of_character = _byte_characters()
        entries = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = bytes(of_character[c] for c in entry) if all(c in of_character for c in entry) else entry.encode()
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(names)]
        self.width = len(names)
        self.length_a, self.length_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        # Ids as text with the sign that follows: first ids, then second ones, each within and at the end of a group.
        sizes = (len(self.bytes_a), ",", "|"), (self.width, ",", ";")
        self.written = np.array([f"{i}{sign}" for n, *signs in sizes for sign in signs for i in range(n)], dtype=object)
        self.splits = not any(re.search("[^\u2581]\u2581", p) for p in names)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids that both tokenizers give ``text`` after a space; None if one of them does not spell it."""
        parts = _BETWEEN_WORDS.split(text) if self.splits else [text]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [p for p in dict.fromkeys(parts) if p not in self.known]
        for part, b in zip(new, self.b.encode(new, num_threads=1)):
            a = self.a.encode(" " + part, add_special_tokens=False).ids
            whole = (" " + part).encode()
            spelt = b"".join([self.bytes_a[i] for i in a]) == whole and b"".join([self.bytes_b[i] for i in b]) == whole
            self.known[part] = (array("i", a).tobytes(), array("i", b).tobytes()) if spelt else None
        found = [self.known[p] for p in parts]
        if None in found:
            return None
        return tuple(np.frombuffer(b"".join([f[k] for f in found]), np.int32).astype(np.int64) for k in (0, 1))

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int, str, np.ndarray, np.ndarray]:
        """Number of groups and links, the groups as text, and the linked pairs ``a * width + b`` with their number."""
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.zeros((2, end_a[-1] + 1), dtype=bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)

        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = a + last_a * len(self.bytes_a)
        order[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = b + last_b * self.width + 2 * len(self.bytes_a)
        text = "".join(self.written[order].tolist())[:-1]

        # Equal ids of a group are taken together, so that a long group gives no more pairs than it has different ids.
        some_a, n_a = np.unique(group_a * len(self.bytes_a) + a, return_counts=True)
        some_b, n_b = np.unique(group_b * self.width + b, return_counts=True)
        of_a = some_a // len(self.bytes_a)
        kinds_b = np.bincount(some_b // self.width)
        left = np.repeat(np.arange(len(some_a)), kinds_b[of_a])
        inside = np.arange(len(left)) - np.repeat(np.cumsum(kinds_b[of_a]) - kinds_b[of_a], kinds_b[of_a])
        right = (np.cumsum(kinds_b) - kinds_b)[of_a[left]] + inside
        pairs, place = np.unique(some_a[left] % len(self.bytes_a) * self.width + some_b[right] % self.width, return_inverse=True)
        times = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(times, place, n_a[left] * n_b[right])
        return len(size_a), int((size_a * size_b).sum()), text, pairs, times


_PAIR: dict[bytes, TokenizerPair] = {}


def _pair(files) -> TokenizerPair:
    """The tokenizers of this worker process, built once."""
    key = hashlib.sha256(b"".join(files.value)).digest()
    if key not in _PAIR:
        _PAIR[key] = TokenizerPair(*files.value)
    return _PAIR[key]


_MEASURED = "key binary, n bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def _align_texts(files):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _pair(files)
        for batch in batches:
            rows = []
            for text, n in zip(batch.column(0), batch.column(1).to_pylist()):
                text = text.as_py()
                key = hashlib.sha256(text.encode()).digest()
                ids = both.encode(text)
                if ids is None:
                    rows.append((key, n, 0, 0, 0, 0, "", [], []))
                    continue
                groups, links, written, pairs, times = both.align(*ids)
                rows.append((key, n, len(ids[0]), len(ids[1]), groups, links, hashlib.sha256(written.encode()).hexdigest(), pairs, times))
            names = ["key", "n", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
            kinds = [pa.binary(), *[pa.int64()] * 5, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return align


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each pair is linked."""
    for batch in batches:
        pairs, row = _lists(batch.column(1))
        some, place = np.unique(pairs, return_inverse=True)
        docs = np.zeros(len(some), dtype=np.int64)
        np.add.at(docs, place, batch.column(0).to_numpy()[row])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(docs)], ["pair", "docs"])


def _measure(counts):
    """Of each text, how many links are their first id's commonest, and the counts of its links added up."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = counts.value
        for batch in batches:
            pairs, row = _lists(batch.column(1))
            times = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[at] == pairs, times, 0)
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(sums[0], row, times * best[at])
            np.add.at(sums[1], row, times * docs[at])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums[0]), pa.array(sums[1])], ["key", "n_best", "count_sum"])

    return measure


def align_documents(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    The first tokenizer encodes the text after a space, the second one the text, to which it adds the space itself.
    Returns per row of ``docs`` its id and

    * ``n_a``, ``n_b``: tokens of either;
    * ``n_groups``: groups between places where both end a token;
    * ``n_links``: pairs of tokens that share a group;
    * ``n_best``: links whose ids are linked in as many documents as any pair with that first id;
    * ``count_sum``: for all links, the number of documents that link their ids;
    * ``groups_sha256``: digest of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one of the tokenizers does not reproduce byte by byte, have no tokens: all
    numbers are 0 and the digest is empty. Rows with equal ids are measured each by its own text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = spark.sparkContext.broadcast((_read(byte_level_file), _read(piece_file)))
    texts = docs.select(F.col(text_col).alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("n"))
    texts = stored(texts.mapInArrow(_align_texts(files), _MEASURED), "aligned-texts")

    width = TokenizerPair(*files.value).width
    pairs = texts.select("n", "pairs").mapInArrow(_count_pairs, "pair bigint, docs bigint").groupBy("pair").agg(F.sum("docs").alias("docs"))
    pairs = stored(pairs.withColumn("a", F.expr(f"pair div {width}")), "linked-pairs")
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    pairs = stored(pairs.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "counted-pairs")
    sums = None
    slices = pairs.count() // PAIRS_AT_ONCE + 1
    for k in range(slices):
        part = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k).toArrow().sort_by("pair")
        if part.num_rows:
            counts = spark.sparkContext.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "docs", "best")))
            part = stored(texts.select("key", "pairs", "times").mapInArrow(_measure(counts), "key binary, n_best bigint, count_sum bigint"), "text-sums")
            counts.destroy()
            sums = part if sums is None else sums.unionByName(part)
    if sums is None:
        sums = spark.createDataFrame([], "key binary, n_best bigint, count_sum bigint")
    if slices > 1:
        sums = sums.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    measured = texts.drop("pairs", "times", "n").join(sums, "key")
    rows = docs.select(F.col(id_col), F.when(F.col(text_col) != "", F.unhex(F.sha2(F.encode(text_col, "UTF-8"), 256))).alias("key"))
    return rows.join(measured, "key", "left").select(id_col, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()
