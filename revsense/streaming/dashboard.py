"""Keeping the dashboard reports current: running counts of the predictions, and a refresh on a timer.

Two streams share the work. One adds up new predictions into small tables of counts as
they arrive. The other fires on a clock, whether or not predictions arrive, computes
all reports from those counts as of its tick, and publishes them as one version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsense.operators import rollups
from revsense.sources.versions import VersionedTables, read_pointer, switch_pointer

REPORTS = ("sentiment_counts", "sentiment_over_time", "recent_reviews", "top_keywords",
           "sentiment_by_source", "overview_stats")
#: Batches whose counts are added up by readers before they are merged into one.
MERGE_EVERY = 50

# The running counts: how a batch is counted, and how counts of several batches add up.
COUNTS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "activity": (rollups.activity_rollup, rollups.merge_activity),
    "keywords": (rollups.daily_keyword_counts, rollups.merge_keyword_counts),
}


def read_counts(spark: SparkSession, counts_dir: str, name: str) -> DataFrame:
    """Running counts of one kind over all batches that are wholly counted.

    The pointer names the first and last batch to add up, so counts that are
    still being written, or were merged into a later batch, are left out.
    """
    span = read_pointer(spark, counts_dir)
    if span is None:
        raise FileNotFoundError(f"no predictions have been counted in {counts_dir}")
    first, last = span.split()
    counts = spark.read.option("basePath", f"{counts_dir}/{name}").parquet(
        *[f"{counts_dir}/{name}/batch={b}" for b in range(int(first), int(last) + 1)])
    return COUNTS[name][1](counts.drop("batch"))


def count_predictions_stream(arrivals: DataFrame, counts_dir: str, checkpoint_dir: str,
                             available_now: bool = False, every: str = "10 seconds") -> StreamingQuery:
    """Count stored predictions per hour and per day and keyword as they arrive.

    Each micro-batch writes only its own counts, so late rows, however old, add
    to their own hour and day, and no state is kept besides the result. The
    pointer moves on once both tables are written: a batch that is run again
    after a failure replaces its own counts, or is left out if it was counted.
    Every ``MERGE_EVERY`` batches, all counts are merged into the newest batch.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, last = map(int, (read_pointer(spark, counts_dir) or f"{batch_id} {batch_id - 1}").split())
        if batch_id <= last:
            return
        merge = batch_id - first >= MERGE_EVERY
        for name, (count, add_up) in COUNTS.items():
            counts = count(batch)
            if merge:
                counts = add_up(counts.unionByName(read_counts(spark, counts_dir, name)))
            counts.write.mode("overwrite").parquet(f"{counts_dir}/{name}/batch={batch_id}")
        switch_pointer(spark, counts_dir, f"{batch_id if merge else first} {batch_id}")

    writer = arrivals.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def clock(spark: SparkSession) -> DataFrame:
    """A stream that has new rows at every trigger, each with its ``timestamp``."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load()


def refresh_reports_stream(ticks: DataFrame, read_history: Callable[[], DataFrame], counts_dir: str,
                           reports_dir: str, checkpoint_dir: str, available_now: bool = False,
                           every: str = "60 seconds", **filters) -> StreamingQuery:
    """Compute and publish the six dashboard reports at every tick.

    ``ticks`` is :func:`clock`, or any stream with a ``timestamp``. The newest
    tick of a trigger is the reports' date, so look-back windows move on
    while no predictions arrive. ``filters`` are the report filters (``days``,
    ``sentiment``, ``interval``). Reports come from the running counts; the
    history is read only for the part of a day or hour at a window's start
    and for the newest reviews. Read the reports with
    :class:`~revsense.sources.versions.VersionedTables`: all of one version
    belong to the same tick, which its table ``refresh`` holds.
    """
    published = VersionedTables(ticks.sparkSession, reports_dir)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tick = batch.agg(F.unix_micros(F.max("timestamp"))).first()[0]
        if tick is None:
            return
        spark = batch.sparkSession
        as_of = F.timestamp_micros(F.lit(tick))
        activity = read_counts(spark, counts_dir, "activity").persist()
        try:
            reports = rollups.dashboard(activity, read_counts(spark, counts_dir, "keywords"), read_history(),
                                        as_of=as_of, **filters)
            published.publish({**reports, "refresh": spark.range(1).select(as_of.alias("refreshed_at"))})
        finally:
            activity.unpersist()

    writer = ticks.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def report_rows(reports: dict[str, DataFrame], refreshed_at) -> DataFrame:
    """The six reports of one refresh as one table of (refreshed_at, report, item, sentiment, value)."""
    none = F.lit(None).cast("string")
    counts = [(s, F.col(s)) for s in ("total", "negative", "neutral", "positive", "unknown")]
    overview = F.inline(F.array(*[F.struct(F.lit(s).alias("item"), c.alias("value")) for s, c in counts]))
    shapes = {
        "sentiment_counts": [none.alias("item"), "sentiment", F.col("count").alias("value")],
        "sentiment_over_time": [F.col("bucket").alias("item"), "sentiment", F.col("count").alias("value")],
        "sentiment_by_source": [F.col("source").alias("item"), "sentiment", F.col("count").alias("value")],
        "top_keywords": [F.col("word").alias("item"), none.alias("sentiment"), F.col("count").alias("value")],
        "recent_reviews": [F.col("record_id").alias("item"), none.alias("sentiment"), F.col("rank").cast("long").alias("value")],
        "overview_stats": [overview, none.alias("sentiment")],
    }
    whole = None
    for name, columns in shapes.items():
        rows = reports[name].select(*columns).select(refreshed_at.alias("refreshed_at"), F.lit(name).alias("report"), "item", "sentiment", "value")
        whole = rows if whole is None else whole.unionByName(rows)
    return whole
