"""Full prediction records from a log that names only the review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.functions.labels import is_rated
from revsense.functions.text import compose_text
from revsense.functions.timefmt import utc_date
from revsense.functions.tokens import remove_stop_words, tokenize
from revsense.operators.prepare import distinct_reviews


def completed_records(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Prediction records with all fields, looked up by ``review_id`` in the reviews.

    One row per prediction. Where the review is unknown, its fields are null
    and there are no keywords. A NaN rating becomes null, so that mean scores stay
    usable. Text is composed after the join, so the shuffle carries it once.
    """
    known = distinct_reviews(reviews.select(
        "review_id", F.col("reviewerID").alias("reviewID"), "asin", "reviewerName", "summary", "reviewText", "source", "overall"))
    rows = predictions.join(known.withColumn("_known", F.lit(True)), "review_id", "left") \
        .withColumn("text", compose_text("summary", "reviewText"))
    rows = remove_stop_words(tokenize(rows, "text", "words"), "words", "filtered")
    return rows.select(
        F.col("prediction_id").cast("string").alias("record_id"), "prediction_id", "review_id", "reviewID", "asin", "reviewerName",
        F.when(F.col("_known"), F.col("text")).alias("text"),
        F.when(F.col("_known"), F.col("filtered")).otherwise(F.array().cast("array<string>")).alias("filtered_words"),
        "sentiment", "timestamp", "source", F.when(is_rated("overall"), F.col("overall")).alias("score"),
        utc_date(F.col("timestamp")).alias("ingest_date"))
