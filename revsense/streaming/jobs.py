"""Structured Streaming jobs: enrich, score, persist, daily counts.

Each job takes a streaming DataFrame of topic records (from
:mod:`revsense.sources.messages`) and runs one query with one file sink, so
every message is parsed once. Accepted and rejected messages go to partitions
of that sink; :func:`revsense.sources.messages.read_outcome` reads either. A file
sink records every committed micro-batch in its own log, so a restarted job (same
checkpoint) neither loses nor repeats output, even if it died in the middle
of a write. Checkpoints must be on shared, durable storage.

``available_now=True`` processes everything present and stops (an
incremental batch run); otherwise the job keeps running on the given
processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsense.functions.labels import label_name
from revsense.functions.messages import encode_json
from revsense.functions.text import compose_text, model_text, stored_model_text
from revsense.functions.timefmt import utc_date
from revsense.operators import messages, models
from revsense.sources.versions import VersionedTables, switch_pointer

ENRICHED_COLUMNS = ["partition", "offset", *messages.ENRICHED_FIELDS]
SCORED_COLUMNS = ["partition", "offset", "reviewerID", "asin", "text", "filtered", "prediction"]
SCORE_FIELDS = ["words", "filtered", "rawFeatures", "features", "rawPrediction", "probability", "prediction"]
RECORD_COLUMNS = ["partition", "offset", *messages.RECORD_FIELDS]


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool, interval: str,
           partition_by: Sequence[str] = ("outcome",)) -> StreamingQuery:
    """Start an append-mode Parquet file sink, exactly-once through its own log."""
    writer = (df.writeStream.format("parquet").outputMode("append").partitionBy(*partition_by)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start(path)


def enrich_stream(raw: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                  interval: str = "10 seconds") -> StreamingQuery:
    """Decode and enrich raw review messages.

    Writes the decoded columns, ``text_prepared`` and ``value``, the row as a
    JSON message without null fields, ready for the next topic.
    """
    rows = _with_model_input(raw)
    rows = messages.accepted_only(rows, {"value": encode_json(*messages.ENRICHED_FIELDS)})
    return _start(rows, out_dir, checkpoint_dir, available_now, interval)


def _with_model_input(raw: DataFrame) -> DataFrame:
    rows = messages.judged(raw, messages.decoded_fields)
    return messages.accepted_only(rows, {"text_prepared": compose_text("summary", "reviewText")})


def score_enriched(enriched: DataFrame, model: PipelineModel) -> DataFrame:
    """Score enriched rows with a fitted model.

    The model sees the same text as in training (cleaned headline and body);
    ``text`` keeps the uncleaned ``text_prepared``. Any label field is
    ignored.
    """
    judgement = [c for c in messages.JUDGEMENT if c in enriched.columns]
    base = enriched.drop("label").withColumn("_model_text", model_text("summary", "reviewText"))
    scored = models.predict(model, base, text_col="_model_text")
    return scored.select(*judgement, "reviewerID", "asin", "reviewerName",
                         F.col("text_prepared").alias("text"), "filtered", "prediction", "overall")


def score_stream(raw: DataFrame, model: PipelineModel, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Enrich and score raw messages with a model loaded once.

    Adds ``value``, the scored row as a JSON message.
    """
    scored = score_enriched(_with_model_input(raw), model)
    scored = messages.accepted_only(scored, {
        "filtered": F.col("filtered"), "prediction": F.col("prediction"),
        "value": encode_json("reviewerID", "asin", "reviewerName", "overall", "text", "filtered", "prediction")})
    return _start(scored, out_dir, checkpoint_dir, available_now, interval)


def publish_scored_stream(raw: DataFrame, model: PipelineModel, topic_dir: str, checkpoint_dir: str,
                          available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Score raw messages and publish every column of the scored row.

    ``value`` is a JSON object with the decoded fields, the text and its
    tokens, both feature vectors and the class scores, so that a later consumer
    needs neither the model nor the raw message. Null fields are left out.
    """
    rows = _with_model_input(raw).drop("label").withColumn("_model_text", model_text("summary", "reviewText"))
    scored = models.predict_in_full(model, rows, "_model_text")
    fields = [f for f in messages.RAW_FIELDS if f != "label"]
    value = encode_json(*fields, F.col("text_prepared").alias("text"), *SCORE_FIELDS)
    published = messages.accepted_only(scored, {"value": value}).select(*messages.JUDGEMENT, "value")
    return _start(published, topic_dir, checkpoint_dir, available_now, interval)


def _start_history(rows: DataFrame, history_dir: str, checkpoint: str, available_now: bool,
                   interval: str) -> StreamingQuery:
    """Append history rows, partitioned by ingestion date."""
    return _start(rows.withColumn("ingest_date", utc_date(F.col("timestamp"))), history_dir, checkpoint,
                  available_now, interval, partition_by=("outcome", "ingest_date"))


def persist_stream(scored: DataFrame, history_dir: str, checkpoint_dir: str,
                   available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Append prediction records to the history, partitioned by ingestion date.

    Append only: a redelivered message is stored again. A failed write fails
    the micro-batch. Read the records with
    :func:`~revsense.sources.history.read_history`.
    """
    return _start_history(messages.judged(scored, messages.record_fields), history_dir, checkpoint_dir, available_now, interval)


def end_to_end_stream(raw: DataFrame, model: PipelineModel, history_dir: str, checkpoint_dir: str,
                      available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Raw messages to stored prediction records in one query, no intermediate topics."""
    scored = score_enriched(_with_model_input(raw), model)
    records = scored.select(
        *messages.JUDGEMENT, F.col("reviewerID").alias("reviewID"), "asin", "reviewerName", "text",
        F.coalesce("filtered", F.array().cast("array<string>")).alias("filtered_words"),
        label_name(F.col("prediction")).alias("sentiment"),
        F.current_timestamp().alias("timestamp"),
        messages.record_id().alias("record_id"),
        F.lit(None).cast("string").alias("source"),
        F.col("overall").alias("score"))
    records = messages.accepted_only(records, {c: F.col(c) for c in ("filtered_words", "sentiment")})
    return _start_history(records, history_dir, checkpoint_dir, available_now, interval)


def rescore_history(history: DataFrame, model: PipelineModel, store: str, name: str) -> None:
    """Write a stored history anew with the sentiments of another model, then make it the current one.

    ``history`` streams the stored records. Each trigger scores its next files and
    commits them, so a run that was stopped goes on where it was when it is
    called again with the same ``name``. Readers of
    :func:`~revsense.sources.history.read_current_history` keep the old history until
    the new one is whole. ``previous_sentiment`` holds what was stored before; all other fields stay.
    """
    spark = history.sparkSession
    rows = history.select(F.struct("*").alias("_row"), stored_model_text("text").alias("text"))
    scored = models.predict(model, rows).select("_row.*", F.col("_row.sentiment").alias("previous_sentiment"),
                                                label_name(F.col("prediction")).alias("_new"))
    rescored = scored.withColumns({"sentiment": F.col("_new"), "ingest_date": utc_date(F.col("timestamp"))}).drop("_new")
    _start(rescored, f"{store}/{name}", f"{store}/checkpoints/{name}", True, "", ("ingest_date",)).awaitTermination()
    switch_pointer(spark, store, name)


def daily_counts_stream(history: DataFrame, result_dir: str, checkpoint_dir: str,
                        available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Keep per-(UTC day, sentiment) counts current as predictions are appended.

    No watermark: a late row, however old, still adds to its own day. The
    state holds one counter per (day, sentiment), so it stays small. Each
    micro-batch publishes the complete counts as a new version of the table
    ``counts`` in ``result_dir`` (see :mod:`revsense.sources.versions`).
    """
    published = VersionedTables(history.sparkSession, result_dir)

    counts = (history.filter(F.col("timestamp").isNotNull())
              .groupBy(utc_date(F.col("timestamp")).alias("day"), "sentiment")
              .agg(F.count(F.lit(1)).cast("long").alias("count")))

    def write(batch: DataFrame, batch_id: int) -> None:
        published.publish({"counts": batch})

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    return writer.start()

