"""Jobs that complete the stored predictions: missing fields and missing reviews."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import LABEL_NAMES, label_name
from revsense.functions.text import model_text
from revsense.operators import completion, models, prepare
from revsense.plans.training import train_sentiment_model
from revsense.session import materialize, work_dir
from revsense.sources.history import read_current_history
from revsense.sources.tables import read_table
from revsense.sources.versions import switch_pointer

COMPLETED_COLUMNS = ["prediction_id", "review_id", "reviewID", "asin", "reviewerName", "text", "filtered_words",
                     "sentiment", "timestamp", "source", "score"]
BACKFILL_SCHEMA = "review_id long, asin string, sentiment string"


def complete_prediction_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild full prediction records from the keyed log and the reviews.

    The records become the current history of ``store``, which the dashboard
    reports read; ``record_id`` there is the prediction's id. Every logged
    prediction keeps its row, also where its review is unknown.
    """
    store = store or work_dir(spark, "completed-history")
    predictions, reviews = (read_table(spark, tables_dir, name) for name in ("review_predictions", "review_records"))
    name = uuid.uuid4().hex
    records = completion.completed_records(predictions, reviews)
    # One date's records meet in a few files, not in one file per task; large dates stay split.
    records.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(f"{store}/{name}")
    switch_pointer(spark, store, name)
    return read_current_history(spark, store).select(*COMPLETED_COLUMNS)


def backfill_missing_predictions(spark: SparkSession, tables_dir: str, log: str | None = None) -> DataFrame:
    """Score the reviews that have no valid prediction yet and append them to a log.

    A review is served by a prediction in ``review_predictions`` or in ``log``, the
    folder of earlier backfills. A run that is repeated, or started again after it
    broke off, therefore adds only what is still missing. One run at a time may
    write to a log. Returns the predictions added by this run.
    """
    log = log or work_dir(spark, "backfill")
    # A log that is still empty can be read like any other.
    spark.createDataFrame([], BACKFILL_SCHEMA).write.mode("ignore").parquet(f"{log}/start")
    added = spark.read.schema(BACKFILL_SCHEMA).option("recursiveFileLookup", True).parquet(log)
    served = read_table(spark, tables_dir, "review_predictions").select("review_id", "sentiment") \
        .unionByName(added.select("review_id", "sentiment")).filter(F.col("sentiment").isin(*LABEL_NAMES.values()))
    reviews = read_table(spark, tables_dir, "review_records").select("review_id", "asin", "summary", "reviewText")
    missing = prepare.distinct_reviews(reviews.join(served, "review_id", "left_anti")) \
        .select("review_id", "asin", model_text("summary", "reviewText").alias("text"))
    scored = models.predict(train_sentiment_model(spark, tables_dir).model, missing)
    return materialize(scored.select("review_id", "asin", label_name("prediction").alias("sentiment")), f"{log}/{uuid.uuid4().hex}")
