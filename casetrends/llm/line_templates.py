"""Dropping lines that follow a template already seen in another document.

Lines are sorted into a tree of fixed depth, as log parsers do: by their number of
words, then by their leading words, where a word with a digit counts as a
variable field. All words of a very short line lead to its leaf. Two lines of a
leaf follow one template when most of their other words agree; the places where
they differ are its variable fields. A leaf can hold any number of templates, and
whether a line recurs depends on no line but those that it agrees with. All work
is in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetrends.llm.scratch import stored
from casetrends.operators.sizing import broadcast_if_small


_SPACE = r" \t\r\f\x0B"


def _lines(docs: DataFrame, depth: int, min_words: int) -> DataFrame:
    """Every line with words: its place, its words with variable fields masked, and its leaf in the tree.

    The path of a line with fewer than ``min_words`` words is all of them, unmasked.
    """
    lines = docs.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("line", "raw"))
    lines = lines.where(F.col("raw").rlike(f"[^{_SPACE}]"))
    lines = lines.select("id", "line", "raw", F.split(F.btrim("raw", F.lit(" \t\r\f\v")), f"[{_SPACE}]+").alias("words"))
    fields = F.transform("words", lambda w: F.when(w.rlike("[0-9]"), "<*>").otherwise(w))
    masked = F.when((F.size("words") >= min_words) & F.col("raw").rlike("[0-9]"), fields).otherwise(F.col("words"))  # few lines have any
    lines = lines.select("id", "line", masked.alias("words"))
    path = F.when(F.size("words") < min_words, F.col("words")).otherwise(F.slice("words", 1, depth))
    return lines.withColumn("leaf", F.xxhash64(F.size("words"), path))


def _agreeing(pairs: DataFrame, forms: DataFrame, agreement: float) -> DataFrame:
    """The forms of those ``pairs`` (form, other) that agree in enough words."""
    words = forms.select("form", "words")
    both = pairs.join(words, "form").join(words.select(F.col("form").alias("other"), F.col("words").alias("others")), "other")
    return both.where(F.size(F.array_intersect("words", "others")) >= _needed(agreement)).select("form").distinct()


def _needed(agreement: float) -> Column:
    return F.ceil(F.size("words") * agreement - 1e-9)


def _variants(forms: DataFrame, agreement: float) -> DataFrame:
    """Each ``form`` that agrees in enough of its ``words`` with one that a document with a smaller id holds.

    Two lines that agree in enough words share one of their rarest, so only lines that share one of these are compared:
    first with the earliest such line, which settles the variants of a common template, and the others with all.
    """
    words = forms.select("form", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    shared = words.join(counts, "word").groupBy("form").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("shared"))
    # As many words as may differ, and one more; words that no other line has are the rarest.
    rarest = F.size("shared") - _needed(agreement) + 1
    shared = forms.join(shared, "form").select("form", "first", "shared", rarest.alias("rarest")).where("rarest > 0")
    entries = stored(shared.select("form", "first", F.explode(F.expr("slice(shared, 1, rarest).word")).alias("word")), "line-words")

    earliest = entries.groupBy("word").agg(F.min(F.struct("first", "form")).alias("earliest"), F.max("first").alias("last")).where("earliest.first < last")
    pairs = entries.join(earliest, "word").where("earliest.first < first").select("form", F.col("earliest.form").alias("other")).distinct()
    settled = stored(_agreeing(pairs, forms, agreement), "line-variants")
    others = entries.select("word", F.col("form").alias("other"), F.col("first").alias("before"))
    pairs = entries.join(broadcast_if_small(settled), "form", "left_anti").join(others, "word").where("before < first").select("form", "other").distinct()
    return settled.unionByName(_agreeing(pairs, forms, agreement))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", depth: int = 3, agreement: float = 0.6, min_words: int = 4) -> DataFrame:
    """``docs`` without the lines whose template occurs in a document with a smaller id.

    Two lines of a leaf follow one template when they agree in at least ``agreement`` of their words after the
    first ``depth``. Lines with fewer than ``min_words`` words recur only when equal. Blank lines and repeats within one document are kept. All columns are kept and
    ``n_lines_dropped`` is added. Null texts and rows without an id stay as they are. Rows that share an id are one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = _lines(texts, depth, min_words)
    places = stored(lines.select("id", "line", "leaf", F.xxhash64("words").alias("form")), "line-places")
    leaves = places.groupBy("leaf").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min("form").alias("a"), F.max("form").alias("b"))
    leaves = stored(leaves.where("first < last").select("leaf", (F.col("a") != F.col("b")).alias("varied")), "line-leaves")

    # The leading words are the same in the whole leaf, so only those after them tell whether lines agree.
    # A word counts with its leaf and its place, so that lines agree in the words that both of them hold.
    varied = lines.join(broadcast_if_small(leaves.where("varied").select("leaf")), "leaf", "left_semi")
    placed = F.transform(F.slice("words", depth + 1, F.size("words")), lambda w, at: F.xxhash64("leaf", at, w))
    forms = varied.select("id", F.xxhash64("words").alias("form"), placed.alias("words")).groupBy("form").agg(F.min("id").alias("first"), F.first("words").alias("words"))
    variants = stored(_variants(stored(forms, "line-forms"), agreement), "line-variants")

    recurring = stored(places.join(broadcast_if_small(leaves), "leaf", "left_semi").select("id", "line", "form"), "line-recurring")
    first = recurring.groupBy("form").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = first.join(variants.withColumn("variant", F.lit(True)), "form", "left").where("variant or first < last").drop("last")
    dropped = recurring.join(first, "form").where("variant or id > first").groupBy(F.col("id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    joined = docs.drop("n_lines_dropped").join(dropped, F.col(id_col) == F.col("_id"), "left")
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda x, i: ~F.array_contains("_lines", i)), "\n")
    text = F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(kept)
    others = [c for c in docs.columns if c != "n_lines_dropped"]
    return joined.select(*[text.alias(c) if c == text_col else c for c in others], F.greatest(F.size("_lines"), F.lit(0)).alias("n_lines_dropped"))
