"""Review messages in the broker record layout (partition, offset, timestamp, key, value).

The same functions serve batch tables of exported topic records and
streaming DataFrames read from a broker or a landing folder: validation,
permissive decoding, enrichment with the model input text, encoding for the
next topic, and shaping scored messages into stored prediction records.
Every step is a per-row projection, so streams need no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.functions.labels import label_name
from revsense.functions.messages import (
    REASONS, encode_json, field_as, parse_accepted, parse_message, rejection_reason,
)
from revsense.functions.text import compose_text
from revsense.functions.timefmt import utc_date
from revsense.schemas import RAW_MESSAGE_FIELDS

POSITION = ["partition", "offset"]
RAW_FIELDS = [name for name, _ in RAW_MESSAGE_FIELDS]
ENRICHED_FIELDS = [*RAW_FIELDS, "text_prepared"]
ACCEPTED, REJECTED = "accepted", "rejected"
JUDGEMENT = [*POSITION, "outcome", "reason", "raw_value"]
RECORD_FIELDS = ["reviewID", "asin", "reviewerName", "text", "filtered_words", "sentiment", "timestamp"]


def with_checks(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and ``_json`` (the parsed VARIANT).

    The value is parsed once into its own column; the checks and the decoding
    both read that column.
    """
    parsed = messages.withColumn("_json", parse_message(F.col("value")))
    checked = parsed.withColumn("reason", rejection_reason(F.col("value"), F.col("_json")))
    return checked.withColumn("_json", parse_accepted(F.col("_json"), F.col("reason")))


def validate(messages: DataFrame) -> DataFrame:
    """One row per message: accepted flag and rejection reason."""
    return messages.select(*POSITION, rejection_reason(F.col("value")).alias("reason")) \
        .select(*POSITION, F.col("reason").isNull().alias("accepted"), "reason")


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per UTC broker day and reason, with their share of the day.

    One aggregation by day counts all messages and each rejection reason
    (combined map-side); the counts are then unpivoted to one row per day and
    reason that occurred.
    """
    reason = rejection_reason(F.col("value"))
    per_day = messages.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("day_messages"),
        *[F.count_if(reason == r).cast("long").alias(r) for r in REASONS])
    pairs = ", ".join(f"'{r}', {r}" for r in REASONS)
    return (per_day.select("day", "day_messages",
                           F.expr(f"stack({len(REASONS)}, {pairs}) AS (reason, messages)"))
            .filter(F.col("messages") > 0)
            .select("day", "reason", "messages",
                    (F.col("messages") / F.col("day_messages")).alias("share")))


def accepted_rows(checked: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` for the accepted messages of a checked table.

    The row is emitted through a generator rather than a filter: a filter on
    the reason would be pushed below the projection that parses the message
    and make Spark parse every accepted message twice.
    """
    keep = F.filter(F.array(F.struct(*columns)), lambda _: F.col("reason").isNull())
    return checked.select(F.inline(keep))


def rejected(checked: DataFrame) -> DataFrame:
    """Quarantine rows: position, reason and the raw value of rejected messages."""
    return checked.filter(F.col("reason").isNotNull()).select(*POSITION, "reason", "value")


def decoded_fields(parsed: Column) -> list[Column]:
    """The nine review fields, typed; wrong JSON types decode to null."""
    return [field_as(parsed, name, kind).alias(name) for name, kind in RAW_MESSAGE_FIELDS]


def decode(messages: DataFrame) -> DataFrame:
    """Every message with typed review columns (all null when not accepted)."""
    return with_checks(messages).select(*POSITION, *decoded_fields(F.col("_json")))


def enrich(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted messages decoded with ``text_prepared``, and the rejected ones.

    ``text_prepared`` is headline, one space, body, with 'empty_review' for
    blank text; it is not cleaned. Redelivered messages are processed again.
    """
    checked = with_checks(messages)
    accepted = accepted_rows(checked, [F.col(c) for c in POSITION] + decoded_fields(F.col("_json"))) \
        .withColumn("text_prepared", compose_text("summary", "reviewText"))
    return accepted, rejected(checked)


def judged(messages: DataFrame, fields: Callable[[Column], list[Column]]) -> DataFrame:
    """Accepted and rejected messages in one table, from one parse.

    ``outcome`` is 'accepted' or 'rejected'. Rejected messages have a
    ``reason`` and their bytes in ``raw_value``; ``fields``, which are made
    from the parsed message, are those of accepted ones.
    """
    bad = F.col("reason").isNotNull()
    return with_checks(messages).select(
        *POSITION, F.when(bad, REJECTED).otherwise(ACCEPTED).alias("outcome"), "reason",
        F.when(bad, F.col("value")).alias("raw_value"), *fields(F.col("_json")))


def accepted_only(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns to a judged table that stay null for rejected messages."""
    return rows.withColumns({name: F.when(F.col("outcome") == ACCEPTED, c) for name, c in columns.items()})


def encode(enriched: DataFrame, fields: list[str] = ENRICHED_FIELDS) -> DataFrame:
    """One JSON message value per row; null fields are left out."""
    return enriched.select(*POSITION, encode_json(*fields).alias("value"))


def scored_projection(messages: DataFrame) -> DataFrame:
    """Short view of accepted scored messages: reviewer, product, input text and
    the prediction truncated to an integer (no name mapping)."""
    j = F.col("_json")
    return accepted_rows(with_checks(messages), [
        F.col("partition"), F.col("offset"),
        field_as(j, "reviewerID", "string").alias("reviewerID"),
        field_as(j, "asin", "string").alias("asin"),
        field_as(j, "text", "string").alias("text_input"),
        field_as(j, "prediction", "number_int").alias("predicted_sentiment")])


def prediction_sentiment(parsed: Column) -> Column:
    """negative, neutral or positive for a numeric prediction equal to 0, 1 or 2;
    'unknown' for anything else, including a missing or null prediction."""
    return label_name(field_as(parsed, "prediction", "double"))


def record_id() -> Column:
    """A 24-hex-digit record id from the message position: 8 digits of topic
    partition and 16 of offset. Unique per message, redeliveries included,
    and the same when a batch is replayed."""
    return F.concat(F.lpad(F.hex(F.col("partition").cast("long")), 8, "0"),
                    F.lpad(F.hex(F.col("offset")), 16, "0")).cast("string")


def record_fields(parsed: Column, ingest_time: Column | None = None) -> list[Column]:
    """The fields of a stored prediction record, from a parsed scored message.

    ``reviewID`` copies the reviewer id (it is not a review key); a missing
    keyword list becomes an empty array. ``timestamp`` is the ingestion time:
    the micro-batch time in a stream, so a replayed batch stamps the same time.
    Besides the record fields, rows carry ``record_id`` and the optional
    ``source`` and ``score`` (the review's rating) that the reports read.
    """
    ts = ingest_time if ingest_time is not None else F.current_timestamp()
    return [
        field_as(parsed, "reviewerID", "string").alias("reviewID"),
        field_as(parsed, "asin", "string").alias("asin"),
        field_as(parsed, "reviewerName", "string").alias("reviewerName"),
        field_as(parsed, "text", "string").alias("text"),
        F.coalesce(field_as(parsed, "filtered", "string_array"),
                   F.array().cast("array<string>")).alias("filtered_words"),
        prediction_sentiment(parsed).alias("sentiment"),
        ts.alias("timestamp"),
        record_id().alias("record_id"),
        field_as(parsed, "source", "string").alias("source"),
        field_as(parsed, "overall", "double").alias("score")]


def prediction_records(messages: DataFrame, ingest_time: Column | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    """Stored prediction records from scored messages, and the rejected messages."""
    checked = with_checks(messages)
    records = accepted_rows(checked, [F.col(c) for c in POSITION] + record_fields(F.col("_json"), ingest_time))
    return records, rejected(checked)


def publish(reviews: DataFrame) -> DataFrame:
    """One JSON message per review row with every field kept (nulls as null).

    A NaN rating is written as null, since JSON has no NaN.
    """
    cols = [F.when(F.isnan("overall"), F.lit(None).cast("double")).otherwise(F.col("overall"))
            .alias("overall") if c == "overall" else F.col(c) for c in reviews.columns]
    return reviews.select("review_id", encode_json(*cols, keep_nulls=True).alias("value"))
