"""What each release changed, and what it will still change.

Every release repeats the whole history, so users of the case table would have to
reload all of it. :func:`release_changes` lists the records that a release added,
withdrew or changed, and :func:`changed_rows` takes their new rows, so a user
loads only these. :func:`expected_series` uses the same repetition the other way:
how much earlier releases lacked of their last days tells how much the newest one
still lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetrends.operators.series import rolling_mean
from casetrends.operators.sizing import broadcast_if_small
from casetrends.schema import DATE_COL, SNAPSHOT_COL, STATE_COL

# Columns that name the release rather than describe the case.
RELEASE_COLUMNS = ("FECHA_ACTUALIZACION", "source_file", SNAPSHOT_COL)


def _numbered_releases(cases: DataFrame) -> DataFrame:
    """``snapshot_date, release, n_releases``: one row per publication day, so always small."""
    days = cases.select(SNAPSHOT_COL).distinct().where(F.col(SNAPSHOT_COL).isNotNull())
    return days.select(
        SNAPSHOT_COL, F.row_number().over(Window.orderBy(SNAPSHOT_COL)).alias("release"), F.count("*").over(Window.partitionBy()).alias("n_releases")
    )


def release_changes(cases: DataFrame, id_col: str = "ID_REGISTRO", ignore: Sequence[str] = RELEASE_COLUMNS) -> DataFrame:
    """The records that differ between each release and the one before, the first being compared with nothing.

    ``cases`` has ``snapshot_date``. A record's values in a column are the set of distinct values, null included, over
    all its rows in a release, so repeated rows and their order change nothing. Returns ``snapshot_date``, the id,
    ``change`` (``added``, ``withdrawn`` or ``changed``) and ``changed_columns``, those whose sets differ, in table
    order. Rows without an id or a snapshot date belong to no record.

    A record whose rows all have one checksum in both releases is unchanged; that holds for nearly all and needs only
    checksums to be shuffled. The columns of the others are then compared as sets. Both steps aggregate before they
    shuffle, so an id with very many rows is no heavier than others.
    """
    compared = [c for c in cases.columns if c != id_col and c not in set(ignore)]
    releases = F.broadcast(_numbered_releases(cases))
    rows = cases.where(F.col(id_col).isNotNull()).join(releases, SNAPSHOT_COL)
    # The checksum passes over nulls, so where they stand is part of it.
    content = F.xxhash64(*compared, F.array(*[F.col(c).isNull() for c in compared]))
    heads = rows.groupBy(id_col, "release", "n_releases").agg(F.min(content).alias("lo"), F.max(content).alias("hi"))
    record = Window.partitionBy(id_col).orderBy("release")
    same = (F.col("lo") == F.col("hi")) & (F.lag("lo").over(record) == F.col("lo")) & (F.lag("hi").over(record) == F.col("hi"))
    marked = heads.select(
        id_col,
        "release",
        (F.lag("release", 1, 0).over(record) != F.col("release") - 1).alias("is_new"),
        (F.col("release") == 1).alias("is_first"),
        same.alias("same"),
        ((F.col("release") < F.col("n_releases")) & (F.lead("release", 1, 0).over(record) != F.col("release") + 1)).alias("is_gone"),
    )
    here = F.when(F.col("is_new") | F.col("is_first"), "added").when(~F.col("same"), "changed")
    then = F.when(F.col("is_gone"), "withdrawn")
    pair = F.array(F.struct("release", here.alias("change")), F.struct((F.col("release") + 1).alias("release"), then.alias("change")))
    steps = marked.select(id_col, F.explode(pair).alias("s")).select(id_col, "s.*").where("change IS NOT NULL")
    steps = steps.checkpoint(eager=True)

    maybe = steps.where("change = 'changed'").select(F.col(id_col).alias("_id"), F.explode(F.array(F.col("release"), F.col("release") - 1)).alias("_of"), F.col("release").alias("_step"))
    both = rows.join(broadcast_if_small(maybe), (F.col(id_col) == F.col("_id")) & (F.col("release") == F.col("_of")))
    newer = F.col("_of") == F.col("_step")
    sets = both.groupBy(id_col, F.col("_step").alias("release")).agg(*[F.collect_set(F.struct(newer.alias("newer"), F.col(c).alias("v"))).alias(c) for c in compared])
    # A column is unchanged when each of its values stands on both sides.
    differs = ", ".join(f"CASE WHEN size(`{c}`) < 2 * size(array_distinct(transform(`{c}`, x -> struct(x.v)))) THEN '{c}' END" for c in compared)
    changed = sets.select(id_col, "release", F.lit("changed").alias("change"), F.expr(f"filter(array({differs}), x -> x IS NOT NULL)").alias("changed_columns")).where("size(changed_columns) > 0")
    others = steps.where("change <> 'changed'").select(id_col, "release", "change", F.expr("CAST(array() AS array<string>)").alias("changed_columns"))
    return others.unionByName(changed).join(releases, "release").select(SNAPSHOT_COL, id_col, "change", "changed_columns")


def changed_rows(cases: DataFrame, changes: DataFrame, id_col: str = "ID_REGISTRO") -> DataFrame:
    """The rows that a user of the previous release lacks: those of added and changed records, in the release that changed them."""
    new = changes.where("change <> 'withdrawn'").select(SNAPSHOT_COL, id_col)
    return cases.join(new, [SNAPSHOT_COL, id_col], "left_semi")


def expected_series(series: DataFrame, size: int = 7) -> DataFrame:
    """The newest release's daily counts with the counts that they will reach once reporting is complete.

    ``series`` has ``snapshot_date, ENTIDAD_UM, cohort, FECHA_INGRESO, n_cases`` of every release. A day's age is the
    number of days from it to the release. ``completeness`` is, over all earlier releases and all states, the cohort's
    count of the days that had this age, divided by the newest release's count of the same days. ``expected_cases``
    divides the count by it, and ``rolling_mean`` is the mean of that over ``size`` rows. All three are null where
    earlier releases say nothing. The series hold one row per state and day, so every step here is small.
    """
    newest = F.max(SNAPSHOT_COL).over(Window.partitionBy())
    days = series.where(F.col(SNAPSHOT_COL).isNotNull()).groupBy(SNAPSHOT_COL, "cohort", DATE_COL).agg(F.sum("n_cases").alias("n"))
    releases = series.select(SNAPSHOT_COL).distinct().where(F.col(SNAPSHOT_COL).isNotNull()).select(SNAPSHOT_COL, newest.alias("newest"))
    releases = releases.checkpoint(eager=True)
    last = F.broadcast(releases.where(F.col(SNAPSHOT_COL) == F.col("newest")).select(SNAPSHOT_COL))
    earlier = F.broadcast(releases.where(F.col(SNAPSHOT_COL) < F.col("newest")).select(F.col(SNAPSHOT_COL).alias("earlier")))

    age = F.datediff(F.col("earlier"), DATE_COL).alias("age")
    then = days.join(earlier, F.col(SNAPSHOT_COL) == F.col("earlier")).select("cohort", age, F.col("n").alias("n_then"), F.lit(0).cast("bigint").alias("n_now"))
    # Each day of the newest release had one age in every earlier one: releases are few, one per publication day.
    now = days.join(last, SNAPSHOT_COL).crossJoin(earlier).select("cohort", age, F.lit(0).cast("bigint").alias("n_then"), F.col("n").alias("n_now"))
    complete = then.unionByName(now).groupBy("cohort", "age").agg((F.sum("n_then") / F.nullif(F.sum("n_now"), F.lit(0))).alias("completeness"))

    rows = series.join(last, SNAPSHOT_COL).withColumn("age", F.datediff(SNAPSHOT_COL, DATE_COL)).join(complete, ["cohort", "age"], "left")
    rows = rows.withColumn("expected_cases", F.col("n_cases") / F.nullif("completeness", F.lit(0.0)))
    rows = rolling_mean(rows, value_col="expected_cases", size=size, by=(STATE_COL, "cohort"))
    return rows.select(STATE_COL, "cohort", DATE_COL, "n_cases", "completeness", "expected_cases", "rolling_mean")
