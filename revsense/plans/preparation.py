"""Preparation jobs over the raw review dump (``review_records``).

From the raw dump to train, validation and test sets, plus the text,
label and sampling steps on their own. Rows repeating a ``review_id`` are
copies of one review; jobs that report per review count it once. Sampling
jobs are seeded and independent of partitioning.

The ``*_SQL`` constants state results in plain SQL over a view named
``review_records`` (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from revsense.functions import text as T
from revsense.functions.labels import rating_to_label as label_of_rating
from revsense.functions.timefmt import as_instant, utc_date
from revsense.functions.tokens import remove_stop_words as drop_stop_words
from revsense.functions.tokens import tokenize
from revsense.functions.messages import field_as, number_or_text
from revsense.operators import messages, prepare, sampling
from revsense.schemas import BROKER_RECORD, RAW_MESSAGE_FIELDS, REVIEW_RECORD
from revsense.session import materialize, work_dir
from revsense.sources.tables import read_inferred_json, read_splits, read_table, write_splits

PREPARED_SCHEMA = StructType([
    REVIEW_RECORD["review_id"], StructField("split", StringType()),
    *[f for f in REVIEW_RECORD.fields if f.name != "review_id"],
    StructField("label", IntegerType()),
])


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_records")


def prepare_review_splits(spark: SparkSession, tables_dir: str, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Drop incomplete reviews, split each rating stratum 80/10/10, clean and
    label train and validation; write the three sets and the stage counts.

    The sets are written as JSON Lines under ``out_dir`` (one folder per
    split, overwritten), next to ``_stage_row_counts`` and
    ``_train_label_counts``. The returned table is read back from the written
    sets with the declared schema.
    """
    out_dir = out_dir or work_dir(spark, "prepared")
    reviews = _reviews(spark, tables_dir)
    write_splits(prepare.prepare_splits(reviews, seed), f"{out_dir}/sets")
    # Both count reports follow from one small table of stratum sizes.
    sizes = materialize(prepare.stratum_sizes(reviews), f"{out_dir}/_stratum_sizes")
    prepare.stage_row_counts(reviews, sizes).coalesce(1).write.mode("overwrite") \
        .parquet(f"{out_dir}/_stage_row_counts")
    prepare.train_label_counts(reviews, sizes).coalesce(1).write.mode("overwrite") \
        .parquet(f"{out_dir}/_train_label_counts")
    return read_splits(spark, f"{out_dir}/sets", PREPARED_SCHEMA) \
        .select(*[f.name for f in PREPARED_SCHEMA.fields])


EXTENDED_SCHEMA = StructType([*PREPARED_SCHEMA.fields[:2], StructField("is_new", BooleanType()), *PREPARED_SCHEMA.fields[2:]])


def extend_review_splits(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Bring new, edited and deleted reviews into the three sets without moving any earlier review.

    A review once held back for testing so never reaches training. The sets
    are written under ``out_dir`` as in :func:`prepare_review_splits`, with
    ``is_new`` for reviews that had no place before, and read back.
    """
    out_dir = out_dir or work_dir(spark, "extended")
    changes = read_table(spark, tables_dir, "review_changes")
    write_splits(prepare.extend_splits(_reviews(spark, tables_dir), changes, seed), f"{out_dir}/sets")
    return read_splits(spark, f"{out_dir}/sets", EXTENDED_SCHEMA).select(*EXTENDED_SCHEMA.fieldNames())


EXPORT_SCHEMA = StructType([
    BROKER_RECORD["partition"], BROKER_RECORD["offset"], StructField("split", StringType()),
    *[REVIEW_RECORD[name] for name, _ in RAW_MESSAGE_FIELDS if name != "label"],
    StructField("label", IntegerType()),
])


def prepare_json_export(spark: SparkSession, tables_dir: str, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Train, validation and test sets from a JSON Lines export with bad and repeated lines.

    Each value of ``raw_messages`` is one line. Lines that are no strict JSON
    object go to ``rejected`` under ``out_dir`` with their reason and raw value.
    Equal lines are one review, known by its lowest position. A rating given as text
    counts as its number. The sets are written as in
    :func:`prepare_review_splits` and read back.
    """
    out_dir = out_dir or work_dir(spark, "prepared-export")
    lines = read_table(spark, tables_dir, "raw_messages").select("partition", "offset", "value")

    def fields(parsed):
        return [number_or_text(parsed, name).alias(name) if name == "overall" else field_as(parsed, name, kind).alias(name)
                for name, kind in RAW_MESSAGE_FIELDS if name != "label"]

    judged = materialize(messages.judged(prepare.distinct_lines(lines), fields), f"{out_dir}/lines")
    judged.filter(F.col("outcome") == messages.REJECTED).select("partition", "offset", "reason", F.col("raw_value").alias("value")) \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected")
    reviews = judged.filter(F.col("outcome") == messages.ACCEPTED).drop("outcome", "reason", "raw_value") \
        .withColumn("_line", F.struct("partition", "offset"))
    sets = prepare.clean_and_label(prepare.stratified_split(reviews, seed, key="_line"))
    write_splits(sets.select(*EXPORT_SCHEMA.fieldNames()), f"{out_dir}/sets")
    return read_splits(spark, f"{out_dir}/sets", EXPORT_SCHEMA).select(*EXPORT_SCHEMA.fieldNames())


def infer_review_schema(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Read the labelled training set back with an inferred schema.

    Prepares the splits, then reads the JSON Lines training set the way an
    exploratory notebook does: without a declared schema, letting Spark infer
    one (an extra pass over the data).
    """
    out_dir = work_dir(spark, "inferred")
    prepare_review_splits(spark, tables_dir, seed, out_dir)
    return read_inferred_json(spark, f"{out_dir}/sets/split=train")


def drop_incomplete_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a body and a real rating; everything else passes through."""
    return prepare.drop_incomplete(_reviews(spark, tables_dir))


DROP_INCOMPLETE_REVIEWS_SQL = """
SELECT * FROM review_records
WHERE reviewText IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
"""


def _per_review(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return prepare.distinct_reviews(_reviews(spark, tables_dir).select("review_id", *cols))


def rating_to_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's three-class label from its star rating."""
    return _per_review(spark, tables_dir, "overall") \
        .withColumn("label", label_of_rating("overall"))


RATING_TO_LABEL_SQL = """
SELECT DISTINCT review_id, overall,
       CAST(CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
                 WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS INTEGER) AS label
FROM review_records
"""


def compose_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's model input text: headline, space, body, placeholder if blank."""
    return _per_review(spark, tables_dir, "summary", "reviewText") \
        .select("review_id", T.compose_text("summary", "reviewText").alias("text"))


COMPOSE_REVIEW_TEXT_SQL = """
WITH c AS (SELECT DISTINCT review_id, coalesce(summary, '') || ' ' || coalesce(reviewText, '') AS t
           FROM review_records)
SELECT review_id, CASE WHEN regexp_matches(t, '^ *$') THEN 'empty_review' ELSE t END AS text FROM c
"""


def _text_job(spark, tables_dir, expr, name):
    return _per_review(spark, tables_dir, "reviewText") \
        .select("review_id", expr(F.col("reviewText")).alias(name))


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training cleaning of each review body (punctuation first, then digits)."""
    return _text_job(spark, tables_dir, T.clean_text, "clean_text")


CLEAN_REVIEW_TEXT_SQL = r"""
SELECT DISTINCT review_id,
       regexp_replace(trim(regexp_replace(lower(reviewText), '[^\p{L}\p{N}_]+', ' ', 'g')),
                      '\p{Nd}+', '', 'g') AS clean_text
FROM review_records
"""


def clean_review_text_markup_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with links and HTML tags removed before punctuation."""
    return _text_job(spark, tables_dir, lambda c: T.clean_text(c, strip_markup=True), "clean_text")


CLEAN_REVIEW_TEXT_MARKUP_FIRST_SQL = r"""
WITH s AS (
  SELECT DISTINCT review_id,
         regexp_replace(
           regexp_replace(reviewText,
             '(?:https?://|www\.)[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*',
             '', 'g'),
           '<[^>\n]*>', '', 'g') AS t
  FROM review_records)
SELECT review_id,
       regexp_replace(trim(regexp_replace(lower(t), '[^\p{L}\p{N}_]+', ' ', 'g')),
                      '\p{Nd}+', '', 'g') AS clean_text
FROM s
"""


def normalize_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case, punctuation runs to one space, trimmed; digits kept."""
    return _text_job(spark, tables_dir, T.normalize_text, "norm_text")


NORMALIZE_REVIEW_TEXT_SQL = r"""
SELECT DISTINCT review_id,
       trim(regexp_replace(lower(reviewText), '[^\p{L}\p{N}_]+', ' ', 'g')) AS norm_text
FROM review_records
"""


def strip_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review body without web links."""
    return _text_job(spark, tables_dir, T.strip_urls, "text")


STRIP_URLS_SQL = r"""
SELECT DISTINCT review_id,
       regexp_replace(reviewText,
         '(?:https?://|www\.)[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*',
         '', 'g') AS text
FROM review_records
"""


def strip_html_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review body without HTML-like tags."""
    return _text_job(spark, tables_dir, T.strip_html, "text")


STRIP_HTML_TAGS_SQL = r"""
SELECT DISTINCT review_id, regexp_replace(reviewText, '<[^>\n]*>', '', 'g') AS text FROM review_records
"""


def strip_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review body without decimal digit runs."""
    return _text_job(spark, tables_dir, T.strip_digits, "text")


STRIP_DIGITS_SQL = r"""
SELECT DISTINCT review_id, regexp_replace(reviewText, '\p{Nd}+', '', 'g') AS text FROM review_records
"""


def tokenize_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's composed text split into lower-case tokens."""
    composed = compose_review_text(spark, tables_dir)
    return tokenize(composed, "text", "words").select("review_id", "words")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's tokens without English stop words."""
    words = tokenize_review_text(spark, tables_dir)
    return drop_stop_words(words, "words", "filtered").select("review_id", "filtered")


def stamp_ingestion(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Every record with its UTC ingestion time and date.

    ``now`` fixes the time; otherwise every row of one run gets the run's
    start time.
    """
    ts = as_instant(now) if now is not None else F.current_timestamp()
    return _reviews(spark, tables_dir).select(
        "review_id", ts.alias("ingest_time"), utc_date(ts).alias("ingest_date"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, distinct reviews, complete reviews and split sizes."""
    return prepare.stage_row_counts(_reviews(spark, tables_dir))


_STRATA_SQL = """
WITH r AS (
  SELECT review_id, count(*) AS copies, any_value(overall) AS overall,
         bool_or(reviewText IS NOT NULL) AS has_text
  FROM review_records GROUP BY review_id),
s AS (
  SELECT overall, (has_text AND overall IS NOT NULL AND NOT isnan(overall)) AS complete,
         sum(copies) AS rows, count(*) AS n
  FROM r GROUP BY 1, 2)
"""

STAGE_ROW_COUNTS_SQL = _STRATA_SQL + """
SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows_read,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews,
       CAST(coalesce(sum(n) FILTER (WHERE complete), 0) AS BIGINT) AS kept,
       CAST(coalesce(sum(floor(n * 8 / 10)) FILTER (WHERE complete), 0) AS BIGINT) AS train,
       CAST(coalesce(sum(floor(n * 9 / 10) - floor(n * 8 / 10)) FILTER (WHERE complete), 0) AS BIGINT) AS validation,
       CAST(coalesce(sum(n - floor(n * 9 / 10)) FILTER (WHERE complete), 0) AS BIGINT) AS test
FROM s
"""


def train_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training reviews per label 0, 1, 2 after the stratified split."""
    return prepare.train_label_counts(_reviews(spark, tables_dir))


TRAIN_LABEL_COUNTS_SQL = _STRATA_SQL + """,
t AS (
  SELECT CASE WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label,
         sum(floor(n * 8 / 10)) AS c
  FROM s WHERE complete GROUP BY 1)
SELECT CAST(l.label AS INTEGER) AS label, CAST(coalesce(t.c, 0) AS BIGINT) AS count
FROM (VALUES (0), (1), (2)) AS l(label) LEFT JOIN t ON t.label = l.label
"""


def class_distribution(spark: SparkSession, tables_dir: str, target: int = 1500) -> DataFrame:
    """Training rows per label before and after class balancing."""
    return sampling.class_distribution(train_label_counts(spark, tables_dir), target)


CLASS_DISTRIBUTION_SQL = _STRATA_SQL + """,
t AS (
  SELECT CASE WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label,
         sum(floor(n * 8 / 10)) AS c
  FROM s WHERE complete GROUP BY 1)
SELECT 'before' AS stage, CAST(label AS INTEGER) AS label, CAST(c AS BIGINT) AS count
FROM t WHERE c > 0
UNION ALL
SELECT 'after', CAST(label AS INTEGER),
       CAST(CASE WHEN label = 2 THEN least(c, 1500) ELSE 1500 END AS BIGINT)
FROM t WHERE c > 0
"""


def avg_length_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean model-text length in code points per label."""
    return prepare.avg_length_by_class(_reviews(spark, tables_dir))


AVG_LENGTH_BY_CLASS_SQL = r"""
WITH d AS (
  SELECT DISTINCT review_id, overall, summary, reviewText FROM review_records
  WHERE reviewText IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)),
c AS (
  SELECT CASE WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label,
         coalesce(regexp_replace(trim(regexp_replace(lower(summary), '[^\p{L}\p{N}_]+', ' ', 'g')), '\p{Nd}+', '', 'g'), '')
         || ' ' ||
         coalesce(regexp_replace(trim(regexp_replace(lower(reviewText), '[^\p{L}\p{N}_]+', ' ', 'g')), '\p{Nd}+', '', 'g'), '') AS t
  FROM d)
SELECT CAST(label AS INTEGER) AS label, count(*) AS reviews,
       avg(length(CASE WHEN regexp_matches(t, '^ *$') THEN 'empty_review' ELSE t END)) AS avg_length
FROM c GROUP BY label
"""


def _sampling_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.eligible_for_sampling(_reviews(spark, tables_dir))


def balance_classes(spark: SparkSession, tables_dir: str, target: int = 1500,
                    seed: int = 42) -> DataFrame:
    """Oversample negative and neutral and downsample positive to ``target`` each."""
    return sampling.balance_classes(_sampling_input(spark, tables_dir), target, seed) \
        .select("review_id", "label")


def downsample_class(spark: SparkSession, tables_dir: str, label: int = 2, target: int = 1500,
                     seed: int = 42) -> DataFrame:
    """At most ``target`` distinct random reviews of one class."""
    return sampling.downsample_class(_sampling_input(spark, tables_dir), label, target, seed) \
        .select("review_id", "label")


def oversample_class(spark: SparkSession, tables_dir: str, label: int = 0, target: int = 1500,
                     seed: int = 42) -> DataFrame:
    """Exactly ``target`` rows of one class drawn from repeated reviews."""
    return sampling.oversample_class(_sampling_input(spark, tables_dir), label, target, seed) \
        .select("review_id", "label")


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every row of the dump at a seeded random position 1..N."""
    return sampling.shuffle_rows(_reviews(spark, tables_dir).select("review_id"), seed) \
        .select("review_id", "position")


def random_split(spark: SparkSession, tables_dir: str, weights=(0.9, 0.1),
                 seed: int = 42) -> DataFrame:
    """Complete distinct reviews split about 90/10 by their own seeded hash."""
    reviews = prepare.distinct_reviews(_sampling_input(spark, tables_dir))
    return sampling.random_split(reviews, weights, ("train", "validation"), seed) \
        .select("review_id", "split")
