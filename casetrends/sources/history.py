"""All releases in one table that stores each version of a record once.

Every release repeats the whole history, though few of its rows differ from the
last one's. The history keeps a row content with the first and last release that
hold it, so a release costs only its changes and can still be given back whole.

Layout: adding a release writes one new folder ``<root>/changes/release=<name>/``, with
the versions that begin with it in ``kind=began`` and the keys of those that the release
before was the last to hold in ``kind=ended``. ``<root>/releases.json`` lists the folder
of every release and is replaced last: that is the commit. What an addition wrote before
it stopped is never read. Only one release may be added at a time; reads may go on beside it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetrends.schema import CASE_SCHEMA
from casetrends.session import sql_conf, wide_row_settings
from casetrends.sources.files import path_exists, read_small_file, replace_small_file

# A version is what a row says of the case, without the columns that name its release.
CONTENT = [f for f in CASE_SCHEMA if f.name != "FECHA_ACTUALIZACION"]
CONTENT_COLUMNS = [f.name for f in CONTENT]

_CHANGES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CONTENT) + ", copies bigint, version string, valid_from date, valid_to date, release string, kind string"


def _releases(root: str) -> list[dict]:
    """The added releases, oldest first: ``day`` and the ``name`` of its folder."""
    path = f"{root.rstrip('/')}/releases.json"
    return json.loads(read_small_file(path)) if path_exists(path) else []


def history_days(root: str) -> list[dt.date]:
    """The days of the releases in the history, oldest first."""
    return [dt.date.fromisoformat(r["day"]) for r in _releases(root)]


def _changes(spark: SparkSession, root: str, releases: list[dict], kind: str) -> DataFrame:
    folder = f"{root.rstrip('/')}/changes"
    if not releases:
        return spark.createDataFrame([], _CHANGES)
    return spark.read.schema(_CHANGES).option("basePath", folder).parquet(*[f"{folder}/release={r['name']}" for r in releases]).where(F.col("kind") == kind)


def add_release(rows: DataFrame, root: str, day: dt.date) -> bool:
    """Adds the release of ``day``, whose case rows are ``rows``; returns False if the history has it already.

    Releases are added oldest first; an older one than the newest in the history raises ``ValueError``. Of the
    history only the keys of its versions are read, never the rows of earlier releases.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    releases = _releases(root)
    if day.isoformat() in {r["day"] for r in releases}:
        return False
    if releases and day.isoformat() < releases[-1]["day"]:
        raise ValueError(f"the history already goes up to {releases[-1]['day']}; {day} can't be added after it")

    # Rows are grouped by their values, so equal keys only have to tell the versions of different releases apart.
    version = F.md5(F.to_json(F.struct(*CONTENT_COLUMNS, "copies")))
    now = rows.groupBy(*CONTENT_COLUMNS).agg(F.count("*").alias("copies")).withColumn("version", version)
    key = ["version", "valid_from"]
    held = _changes(spark, root, releases, "began").select(*key).join(_changes(spark, root, releases, "ended").select(*key), key, "left_anti")
    changed = now.join(held.withColumnRenamed("version", "before"), F.col("version") == F.col("before"), "full").where("version is null or before is null")
    begins = F.col("before").isNull()
    last = F.lit(releases[-1]["day"] if releases else None).cast("date")
    changed = changed.select(
        *CONTENT_COLUMNS,
        "copies",
        F.coalesce("version", "before").alias("version"),
        F.coalesce("valid_from", F.lit(day)).alias("valid_from"),
        F.when(~begins, last).alias("valid_to"),
        F.when(begins, "began").otherwise("ended").alias("kind"),
    )
    name = f"{day:%y%m%d}-{uuid.uuid4().hex[:12]}"
    with sql_conf(spark, wide_row_settings(spark, rows.count())):
        changed.write.partitionBy("kind").parquet(f"{root}/changes/release={name}")
    replace_small_file(f"{root}/releases.json", json.dumps([*releases, {"day": day.isoformat(), "name": name}]).encode())
    return True


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version: the case columns, ``copies``, ``valid_from`` and ``valid_to``.

    ``copies`` is how many rows of each release say the same. A version runs from the first to the last of
    neighbouring releases that hold it as often; ``valid_to`` is null while the newest release does. One that is
    withdrawn and comes back has a row for each run.
    """
    releases = _releases(root)
    began = _changes(spark, root, releases, "began").drop("valid_to")
    ended = _changes(spark, root, releases, "ended").select("version", "valid_from", "valid_to")
    return began.join(ended, ["version", "valid_from"], "left").select(*CONTENT_COLUMNS, "copies", "valid_from", "valid_to")


def read_release(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The rows of the release of ``day``, repeats included, as it was added but for the columns that name the release."""
    if day not in history_days(root):
        raise ValueError(f"the history has no release of {day}")
    valid = read_history(spark, root).where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))))
    return valid.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*CONTENT_COLUMNS)
