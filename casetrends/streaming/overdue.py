"""Alerts for releases that have not arrived by their cut-off, kept while runs and deliveries come in.

A release becomes due at its cut-off, and the first run after it asks for that
release; so the run that makes a release due also tells that its cut-off has
passed, and the alert goes out in the micro-batch that reads this run. Spark keeps
one small row of state per release, whether a run asked for it and when it first arrived,
without a watermark: a delivery may be read in any order and is never dropped as late.

Every change of an alert is logged once, in a folder per micro-batch that a
replay overwrites with the same rows. The log and the stream's checkpoint belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casetrends.functions.names import publication_day
from casetrends.operators.snapshots import tag_snapshots
from casetrends.session import persisted, sql_conf

_LOG_SCHEMA = "due_date date, arrived_at timestamp_ntz, overdue boolean"

# There is one row of state per calendar day with a release, so few tasks hold them all.
_STATE_TASKS = "4"


def _cutoff(hour: int):
    return F.expr(f"cast(due_date as timestamp_ntz) + make_dt_interval(0, {int(hour)})")


def _releases(runs: DataFrame, arrivals: DataFrame, cutoff_hour: int) -> DataFrame:
    """Per release: whether a run asked for it, and when it first arrived."""
    asked = runs.select(publication_day("started_at", cutoff_hour).alias("due_date"), F.lit(True).alias("due"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"))
    came = tag_snapshots(arrivals).select(F.col("snapshot_date").alias("due_date"), F.lit(False).alias("due"), F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))
    return asked.unionByName(came).where("due_date is not null").groupBy("due_date").agg(F.max("due").alias("due"), F.min("arrived_at").alias("arrived_at"))


def alert_log(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Every change of an alert: ``due_date, arrived_at, overdue`` and the micro-batch ``batch`` that made it.

    The first row of a release raises its alert. A later one tells that the release arrived after all, or, with
    ``overdue`` false, that it had arrived in time and the alert is withdrawn.
    """
    return spark.read.schema(f"{_LOG_SCHEMA}, batch bigint").parquet(alerts_root)


def _last_changes(log: DataFrame) -> DataFrame:
    return log.groupBy("due_date").agg(F.max_by(F.struct("overdue", "arrived_at"), "batch").alias("last"))


def start_overdue_stream(
    runs: DataFrame,
    arrivals: DataFrame,
    alerts_root: str,
    checkpoint_dir: str,
    cutoff_hour: int = 21,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Starts logging alerts under ``alerts_root`` for releases that are overdue.

    ``runs`` (``started_at``) and ``arrivals`` (``path``, ``arrived_at``) are streams. Runs without a start time and
    deliveries of other files change nothing. With ``available_now`` the query reads what is there and stops.
    """
    spark = runs.sparkSession
    # An empty first entry, so that the log can be read before there is any alert.
    spark.createDataFrame([], _LOG_SCHEMA).write.mode("ignore").parquet(f"{alerts_root}/batch=-1")

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        before = _last_changes(alert_log(batch.sparkSession, alerts_root).where(F.col("batch") < batch_id))
        late = F.col("due") & (F.col("arrived_at").isNull() | (F.col("arrived_at") > _cutoff(cutoff_hour)))
        now = batch.select("due_date", F.struct(late.alias("overdue"), "arrived_at").alias("now"))
        news = F.when(F.col("last").isNull(), F.col("now.overdue")).otherwise(F.col("last.overdue") & (F.col("now") != F.col("last")))
        changes = now.join(before, "due_date", "left").where(news).select("due_date", "now.arrived_at", "now.overdue")
        with persisted(changes.coalesce(1)) as rows:
            if not rows.isEmpty():
                rows.write.mode("overwrite").parquet(f"{alerts_root}/batch={batch_id}")

    w = _releases(runs, arrivals, cutoff_hour).writeStream.outputMode("update").foreachBatch(log_changes).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    with sql_conf(spark, {"spark.sql.shuffle.partitions": _STATE_TASKS}):
        return w.start()


def overdue_releases(spark: SparkSession, alerts_root: str, cutoff_hour: int = 21) -> DataFrame:
    """The releases whose alert stands: not arrived by the cut-off, with the time they arrived after all, if they did."""
    standing = _last_changes(alert_log(spark, alerts_root)).where("last.overdue")
    return standing.select("due_date", F.date_format("due_date", "yyMMdd").alias("due_snapshot"), _cutoff(cutoff_hour).alias("cutoff_at"), F.col("last.arrived_at").alias("arrived_at"))
