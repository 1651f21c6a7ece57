"""Message and stream jobs over exported topic tables.

The ``raw_messages`` and ``scored_messages`` tables are topic records in the
broker layout. Batch jobs read them as tables; stream jobs stream them from
the table folder (a table acts as a landing folder, whether it is one file or many),
run to completion with an available-now trigger, and return what their
sinks committed. Output and checkpoints go to a fresh run folder under the
session's shared checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.timefmt import as_instant
from revsense.operators import messages
from revsense.plans.reports import REPORT_DATE
from revsense.plans.training import train_sentiment_model
from revsense.schemas import PREDICTION_RECORD
from revsense.session import materialize, work_dir
from revsense.sources.history import read_current_history, read_history
from revsense.sources.messages import publish, read_message_folder, read_outcome
from revsense.sources.tables import read_table, stream_path
from revsense.sources.versions import VersionedTables
from revsense.streaming import dashboard, jobs


def _topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _topic_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_message_folder(spark, stream_path(tables_dir, name))


def validate_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject every raw message with a reason; rejects are quarantined.

    The rejected messages, with their raw value, are written to a quarantine
    table in the run folder.
    """
    raw = _topic(spark, tables_dir, "raw_messages")
    out = work_dir(spark, "validate")
    # Check every message once; keep the raw value only for rejected ones.
    reason = messages.rejection_reason(F.col("value"))
    checked = materialize(
        raw.select("partition", "offset", reason.alias("reason"), "value")
        .withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))),
        f"{out}/checked")
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked.select("partition", "offset", F.col("reason").isNull().alias("accepted"), "reason")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw messages per broker day and reason, to spot a bad producer."""
    return messages.quarantine_summary(_topic(spark, tables_dir, "raw_messages"))


def decode_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message decoded into typed review columns, permissively."""
    return messages.decode(_topic(spark, tables_dir, "raw_messages"))


def encode_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched raw message encoded as the JSON value for the next topic."""
    accepted, _ = messages.enrich(_topic(spark, tables_dir, "raw_messages"))
    return messages.encode(accepted)


def scored_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short view of each accepted scored message with its integer prediction."""
    return messages.scored_projection(_topic(spark, tables_dir, "scored_messages"))


def publish_review_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every review record as one raw message to a topic folder.

    The messages are appended to a landing folder in the broker layout; the
    result is read back from that folder.
    """
    out = work_dir(spark, "publish")
    published = messages.publish(read_table(spark, tables_dir, "review_records"))
    publish(published.select("value"), f"{out}/topic_raw")
    landed = spark.read.parquet(f"{out}/topic_raw")
    return landed.select(F.get_json_object(F.col("value").cast("string"), "$.review_id")
                         .cast("long").alias("review_id"),
                         F.col("value").cast("string").alias("value"))


def run_enrich(spark: SparkSession, source_folder: str, file_glob: str | None,
               run_dir: str) -> DataFrame:
    """Run (or resume) the enrichment stream over a landing folder once."""
    raw = read_message_folder(spark, source_folder, file_glob)
    jobs.enrich_stream(raw, f"{run_dir}/enriched", f"{run_dir}/checkpoint").awaitTermination()
    return read_outcome(spark, f"{run_dir}/enriched").select(*jobs.ENRICHED_COLUMNS)


def enrich_review_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw messages from the earliest one: decode, add model text, quarantine."""
    return run_enrich(spark, stream_path(tables_dir, "raw_messages"), None, work_dir(spark, "enrich"))


def score_review_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw messages through enrichment and the logistic-regression model."""
    model = train_sentiment_model(spark, tables_dir).model
    run = work_dir(spark, "score")
    raw = _topic_stream(spark, tables_dir, "raw_messages")
    jobs.score_stream(raw, model, f"{run}/scored", f"{run}/checkpoint").awaitTermination()
    return read_outcome(spark, f"{run}/scored").select(*jobs.SCORED_COLUMNS)


def publish_scored_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw messages to the results topic with everything the model computed for them."""
    model = train_sentiment_model(spark, tables_dir).model
    run = work_dir(spark, "publish-scored")
    raw = _topic_stream(spark, tables_dir, "raw_messages")
    jobs.publish_scored_stream(raw, model, f"{run}/results", f"{run}/checkpoint").awaitTermination()
    return read_outcome(spark, f"{run}/results").select("partition", "offset", "value")


def run_persist(spark: SparkSession, source_folder: str, file_glob: str | None,
                run_dir: str) -> DataFrame:
    """Run (or resume) the prediction-writing stream over a landing folder once."""
    scored = read_message_folder(spark, source_folder, file_glob)
    jobs.persist_stream(scored, f"{run_dir}/history", f"{run_dir}/checkpoint").awaitTermination()
    return read_history(spark, f"{run_dir}/history").select(*jobs.RECORD_COLUMNS)


def persist_prediction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream scored messages into the prediction history, partitioned by day."""
    return run_persist(spark, stream_path(tables_dir, "scored_messages"), None, work_dir(spark, "persist"))


def end_to_end_review_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages to stored predictions in one stream, with a model trained on the dump."""
    model = train_sentiment_model(spark, tables_dir).model
    run = work_dir(spark, "end-to-end")
    raw = _topic_stream(spark, tables_dir, "raw_messages")
    jobs.end_to_end_stream(raw, model, f"{run}/history", f"{run}/checkpoint").awaitTermination()
    return read_history(spark, f"{run}/history").select(*jobs.RECORD_COLUMNS)


def rescore_prediction_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Score the stored history again with the current model, and show which sentiments change."""
    store = store or work_dir(spark, "history-store")
    trained = train_sentiment_model(spark, tables_dir)
    jobs.rescore_history(read_message_folder_history(spark, tables_dir), trained.model, store, f"by-{trained.path.split('/')[-2]}")
    old, new = F.col("previous_sentiment"), F.col("sentiment")
    return read_current_history(spark, store).select("record_id", old.alias("old_sentiment"), new.alias("new_sentiment"),
                                                     (~old.eqNullSafe(new)).alias("changed"))


def streaming_daily_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day sentiment counts kept by a stateful stream over the history."""
    run = work_dir(spark, "daily-counts")
    history = read_message_folder_history(spark, tables_dir)
    jobs.daily_counts_stream(history, f"{run}/counts", f"{run}/checkpoints").awaitTermination()
    counts, = VersionedTables(spark, f"{run}/counts").read("counts")
    return counts.select("day", "sentiment", "count")


def read_message_folder_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored prediction history table of a table folder."""
    return spark.readStream.schema(PREDICTION_RECORD).parquet(stream_path(tables_dir, "prediction_store"))


def _refresh_at(spark: SparkSession, tables_dir: str, run: str, instant, **filters) -> dict[str, DataFrame]:
    """Send one tick to the refresh stream of a run folder and read what it publishes."""
    tick = spark.range(1).select(as_instant(instant).alias("timestamp"))
    tick.write.mode("append").parquet(f"{run}/ticks")
    ticks = spark.readStream.schema(tick.schema).parquet(f"{run}/ticks")
    dashboard.refresh_reports_stream(ticks, lambda: read_table(spark, tables_dir, "prediction_store"), f"{run}/counts",
                                     f"{run}/reports", f"{run}/checkpoints/reports", available_now=True, **filters).awaitTermination()
    return dict(zip(dashboard.REPORTS, VersionedTables(spark, f"{run}/reports").read(*dashboard.REPORTS), strict=True))


def _count_history(spark: SparkSession, tables_dir: str, run: str) -> None:
    arrivals = read_message_folder_history(spark, tables_dir)
    dashboard.count_predictions_stream(arrivals, f"{run}/counts", f"{run}/checkpoints/counts", available_now=True).awaitTermination()


def refresh_dashboard_reports(spark: SparkSession, tables_dir: str, days: int | None = None,
                              sentiment: str | None = None, interval: str = "day",
                              as_of=REPORT_DATE) -> DataFrame:
    """Count the stored predictions, refresh the six dashboard reports once and size them up.

    A deployment runs both streams without end, the refresh on its 60-second timer.
    Returns each report table with its row count.
    """
    run = work_dir(spark, "reports")
    _count_history(spark, tables_dir, run)
    reports = _refresh_at(spark, tables_dir, run, as_of, days=days, sentiment=sentiment, interval=interval)
    parts = [report.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("report"), "rows")
             for name, report in reports.items()]
    return reduce(DataFrame.unionByName, parts)


def timed_dashboard_refresh(spark: SparkSession, tables_dir: str,
                            instants=("2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z"), days: int = 30) -> DataFrame:
    """All rows of the six reports at each of several refreshes, between which no prediction arrives.

    The look-back windows move on with the timer alone, and every refresh is
    read back as the one version it was published as.
    """
    run = work_dir(spark, "timed-reports")
    _count_history(spark, tables_dir, run)
    return reduce(DataFrame.unionByName, [
        dashboard.report_rows(_refresh_at(spark, tables_dir, run, instant, days=days), as_instant(instant)) for instant in instants])


def streaming_daily_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each stored keyword per day and sentiment, counted as predictions arrive.

    The top keywords of any range of days follow from these counts alone.
    """
    run = work_dir(spark, "daily-keywords")
    _count_history(spark, tables_dir, run)
    return dashboard.read_counts(spark, f"{run}/counts", "keywords").filter(F.col("day").isNotNull())


STREAMING_DAILY_KEYWORD_COUNTS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, sentiment, word, count(*) AS count
FROM (SELECT timestamp, sentiment, unnest(filtered_words) AS word FROM prediction_store WHERE timestamp IS NOT NULL)
GROUP BY ALL
"""
