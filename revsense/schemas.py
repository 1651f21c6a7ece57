"""Declared schemas of the tables and messages the jobs read and write.

Declaring schemas skips inference passes and keeps types stable: star
ratings are doubles (``5.0`` and ``5`` both occur) and review times are
epoch seconds in a 64-bit integer.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

REVIEW_RECORD = StructType([
    StructField("review_id", LongType()),
    StructField("reviewerID", StringType()),
    StructField("asin", StringType()),
    StructField("reviewerName", StringType()),
    StructField("helpful", ArrayType(LongType())),
    StructField("reviewText", StringType()),
    StructField("overall", DoubleType()),
    StructField("summary", StringType()),
    StructField("unixReviewTime", LongType()),
    StructField("reviewTime", StringType()),
    StructField("source", StringType()),
    StructField("verified", BooleanType()),
])

# Record layout of a message topic (as a Kafka source exposes it, or as a
# landing folder of exported topic records stores it).
BROKER_RECORD = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# Fields of one raw review message, with the type each decodes to.
RAW_MESSAGE_FIELDS = [
    ("reviewerID", "string"),
    ("asin", "string"),
    ("reviewerName", "string"),
    ("reviewText", "string"),
    ("overall", "double"),
    ("summary", "string"),
    ("unixReviewTime", "bigint"),
    ("reviewTime", "string"),
    ("label", "int"),
]

PREDICTION_RECORD = StructType([
    StructField("record_id", StringType()),
    StructField("reviewID", StringType()),
    StructField("asin", StringType()),
    StructField("reviewerName", StringType()),
    StructField("text", StringType()),
    StructField("filtered_words", ArrayType(StringType())),
    StructField("sentiment", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("source", StringType()),
    StructField("score", DoubleType()),
])

HOLDOUT_SCORE = StructType([
    StructField("model", StringType()),
    StructField("example_id", LongType()),
    StructField("label", IntegerType()),
    StructField("prediction", DoubleType()),
    StructField("probability", ArrayType(DoubleType())),
])

# Reviews added, edited or taken down since the dump; the highest revision of a review counts.
REVIEW_CHANGE = StructType([
    REVIEW_RECORD["review_id"],
    StructField("revision", LongType()),
    StructField("deleted", BooleanType()),
    *[f for f in REVIEW_RECORD.fields if f.name != "review_id"],
])

# A prediction log that names the review but neither its channel nor its rating.
REVIEW_PREDICTION = StructType([
    StructField("prediction_id", LongType()),
    StructField("review_id", LongType()),
    StructField("sentiment", StringType()),
    StructField("timestamp", TimestampType()),
])

TABLE_SCHEMAS = {
    "review_records": REVIEW_RECORD,
    "raw_messages": BROKER_RECORD,
    "scored_messages": BROKER_RECORD,
    "prediction_store": PREDICTION_RECORD,
    "holdout_scores": HOLDOUT_SCORE,
    "review_changes": REVIEW_CHANGE,
    "review_predictions": REVIEW_PREDICTION,
}
