"""Dashboard report jobs over the stored prediction history.

Each job reads the ``prediction_store`` table of a table folder. Reports with
a look-back window take ``as_of``: an instant (by default ``REPORT_DATE``, the
end of the exported history), ``None`` for the current time as a live
dashboard uses, or ``"latest"`` for the newest stored timestamp, which a
single record with a wrong clock can move.

The ``*_SQL`` constants state the same results in plain SQL over a view
named ``prediction_store`` (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsense.operators import reports
from revsense.session import materialize, work_dir
from revsense.sources.tables import read_table

REPORT_DATE = "2025-01-01T00:00:00Z"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prediction_store")


def sentiment_counts(spark: SparkSession, tables_dir: str, days: int | None = None,
                     as_of=REPORT_DATE) -> DataFrame:
    """Stored predictions per sentiment, optionally over the last ``days``."""
    return reports.sentiment_counts(_history(spark, tables_dir), days, as_of)


SENTIMENT_COUNTS_SQL = """
SELECT sentiment, count(*) AS count FROM prediction_store GROUP BY sentiment
"""


def sentiment_over_time(spark: SparkSession, tables_dir: str, days: int | None = 30,
                        interval: str = "day", as_of=REPORT_DATE) -> DataFrame:
    """Stored predictions per UTC time bucket and sentiment over a look-back window."""
    return reports.sentiment_over_time(_history(spark, tables_dir), days, interval, as_of)


SENTIMENT_OVER_TIME_SQL = """
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS bucket, sentiment,
       count(*) AS count
FROM prediction_store
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 720 HOUR
GROUP BY 1, 2
"""


def sentiment_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions per source channel and sentiment, largest first."""
    return reports.sentiment_by_source(_history(spark, tables_dir))


SENTIMENT_BY_SOURCE_SQL = """
SELECT source, sentiment, count(*) AS count FROM prediction_store GROUP BY source, sentiment
"""


def overview_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary: totals per sentiment, mean score, latest timestamp."""
    return reports.overview_stats(_history(spark, tables_dir))


OVERVIEW_STATS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'unknown') AS unknown,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(score) END AS avg_score,
       max("timestamp") AS latest_timestamp
FROM prediction_store
"""


def sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-number percent of stored predictions per class, over all rows."""
    return reports.sentiment_shares(_history(spark, tables_dir))


SENTIMENT_SHARES_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE sentiment = 'positive') AS p,
         count(*) FILTER (WHERE sentiment = 'neutral') AS u,
         count(*) FILTER (WHERE sentiment = 'negative') AS n
  FROM prediction_store)
SELECT total,
       CAST(CASE WHEN total > 0 THEN floor(p::DOUBLE / total * 100 + 0.5) ELSE 0 END AS INTEGER) AS pct_positive,
       CAST(CASE WHEN total > 0 THEN floor(u::DOUBLE / total * 100 + 0.5) ELSE 0 END AS INTEGER) AS pct_neutral,
       CAST(CASE WHEN total > 0 THEN floor(n::DOUBLE / total * 100 + 0.5) ELSE 0 END AS INTEGER) AS pct_negative
FROM c
"""


def sentiment_distribution(spark: SparkSession, tables_dir: str, days: int | None = None,
                           as_of=REPORT_DATE) -> DataFrame:
    """Each sentiment label's count and whole-number share in a window."""
    return reports.sentiment_distribution(_history(spark, tables_dir), days, as_of)


SENTIMENT_DISTRIBUTION_SQL = """
WITH l AS (
  SELECT CASE WHEN sentiment IS NULL OR sentiment = '' THEN 'Unknown' ELSE sentiment END AS sentiment
  FROM prediction_store),
c AS (SELECT sentiment, count(*) AS count FROM l GROUP BY sentiment),
t AS (SELECT count(*) AS total FROM l)
SELECT sentiment, count, total,
       CAST(CASE WHEN total > 0 THEN floor(count::DOUBLE / total * 100 + 0.5) ELSE 0 END AS INTEGER) AS percent
FROM c, t
"""


def trend_matrix(spark: SparkSession, tables_dir: str, days: int | None = 30,
                 interval: str = "day", as_of=REPORT_DATE) -> DataFrame:
    """One row per time bucket with zero-filled counts per sentiment."""
    return reports.trend_matrix(_history(spark, tables_dir), days, interval, as_of)


TREND_MATRIX_SQL = """
WITH k AS (
  SELECT timezone('UTC', "timestamp") AS ts, sentiment FROM prediction_store
  WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 720 HOUR)
SELECT strftime(ts, '%Y-%m-%d') AS bucket, strftime(ts, '%b %-d') AS label,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'unknown') AS unknown
FROM k GROUP BY 1, 2
"""


def source_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per source channel with zero-filled counts per class."""
    return reports.source_matrix(_history(spark, tables_dir))


SOURCE_MATRIX_SQL = """
SELECT CASE WHEN source IS NULL OR source = '' THEN 'Unknown' ELSE source END AS source,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM prediction_store GROUP BY 1
"""


def recent_reviews(spark: SparkSession, tables_dir: str, sentiment: str | None = None,
                   limit: int = 10) -> DataFrame:
    """The newest stored predictions, optionally for one sentiment."""
    return reports.recent_reviews(_history(spark, tables_dir), sentiment, limit)


RECENT_REVIEWS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, record_id) AS INTEGER) AS rank
FROM prediction_store
ORDER BY "timestamp" DESC NULLS LAST, record_id
LIMIT 10
"""


def review_feed(spark: SparkSession, tables_dir: str, sentiment: str | None = None,
                limit: int = 10) -> DataFrame:
    """The newest stored predictions formatted as feed display rows."""
    return reports.review_feed(recent_reviews(spark, tables_dir, sentiment, limit))


REVIEW_FEED_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp" DESC NULLS LAST, record_id) AS rank
  FROM prediction_store ORDER BY "timestamp" DESC NULLS LAST, record_id LIMIT 10)
SELECT record_id, CAST(rank AS INTEGER) AS rank,
       CASE WHEN source IS NULL OR source = '' THEN 'Unknown' ELSE source END AS source_label,
       CASE WHEN sentiment IS NULL OR sentiment = '' THEN 'NEUTRAL' ELSE upper(sentiment) END AS sentiment_label,
       CASE WHEN "timestamp" IS NULL THEN 'N/A'
            ELSE strftime(timezone('UTC', "timestamp"), '%b %-d, %Y %-I:%M %p') END AS time_label,
       CASE WHEN text IS NULL OR text = '' THEN 'No content' ELSE text END AS text_label
FROM r
"""


def top_keywords(spark: SparkSession, tables_dir: str, sentiment: str | None = None,
                 days: int | None = None, as_of=REPORT_DATE, k: int = 10) -> DataFrame:
    """The k most frequent stored keywords, optionally for one sentiment and window."""
    return reports.top_keywords(_history(spark, tables_dir), sentiment, days, as_of, k)


TOP_KEYWORDS_SQL = """
WITH w AS (SELECT unnest(filtered_words) AS word FROM prediction_store),
c AS (SELECT word, count(*) AS count FROM w GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 10
"""


def top_keywords_by_sentiment(spark: SparkSession, tables_dir: str, days: int | None = None,
                              as_of=REPORT_DATE, k: int = 10) -> DataFrame:
    """The ten most frequent stored keywords for each of the three classes."""
    return reports.top_keywords_by_sentiment(_history(spark, tables_dir), days, as_of, k)


TOP_KEYWORDS_BY_SENTIMENT_SQL = """
WITH w AS (
  SELECT sentiment, unnest(filtered_words) AS word FROM prediction_store
  WHERE sentiment IN ('negative', 'neutral', 'positive')),
c AS (SELECT sentiment, word, count(*) AS count FROM w GROUP BY sentiment, word),
r AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, word) AS INTEGER) AS rank,
             word, count FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def explode_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stored keyword occurrence with its record, sentiment and time."""
    return reports.explode_keywords(_history(spark, tables_dir))


EXPLODE_KEYWORDS_SQL = """
SELECT record_id, CAST(generate_subscripts(filtered_words, 1) AS INTEGER) AS position,
       unnest(filtered_words) AS word, sentiment, "timestamp"
FROM prediction_store
"""


def time_bucket(spark: SparkSession, tables_dir: str, interval: str = "day") -> DataFrame:
    """Each stored prediction's UTC hour, day, week or month bucket."""
    return reports.time_buckets(_history(spark, tables_dir), interval)


TIME_BUCKET_SQL = """
SELECT record_id, strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS bucket FROM prediction_store
"""


def bucket_label(spark: SparkSession, tables_dir: str, interval: str = "day") -> DataFrame:
    """Chart label of each distinct time bucket."""
    return reports.bucket_labels(_history(spark, tables_dir), interval)


BUCKET_LABEL_SQL = """
SELECT DISTINCT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS bucket,
       strftime(timezone('UTC', "timestamp"), '%b %-d') AS label
FROM prediction_store WHERE "timestamp" IS NOT NULL
"""


def sentiment_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions per product with a zero-filled count per sentiment."""
    return reports.sentiment_by_product(_history(spark, tables_dir))


SENTIMENT_BY_PRODUCT_SQL = """
SELECT asin,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'unknown') AS unknown,
       count(*) AS total
FROM prediction_store GROUP BY asin
"""


def prediction_accuracy_over_time(spark: SparkSession, tables_dir: str, interval: str = "day") -> DataFrame:
    """Agreement of stored predictions with star ratings, to notice when the served model gets worse."""
    return reports.prediction_accuracy(_history(spark, tables_dir), interval)


PREDICTION_ACCURACY_OVER_TIME_SQL = """
WITH r AS (
  SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d') AS bucket, sentiment,
         CASE WHEN score < 3 THEN 0 WHEN score = 3 THEN 1 ELSE 2 END AS label
  FROM prediction_store WHERE "timestamp" IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))
SELECT bucket, label, count(*) AS rated,
       count(*) FILTER (WHERE sentiment = ['negative', 'neutral', 'positive'][label + 1]) AS correct,
       correct / rated AS accuracy
FROM r GROUP BY bucket, label
"""


def deduplicate_prediction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history anew without the repeats of redelivered messages, so that reports count each review once."""
    return materialize(reports.deduplicate_history(_history(spark, tables_dir)),
                       f"{work_dir(spark, 'history')}/prediction_store")


DEDUPLICATE_PREDICTION_HISTORY_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, count(*) OVER (PARTITION BY reviewID, asin, reviewerName, text, filtered_words, sentiment, source, score) AS copies,
         row_number() OVER (PARTITION BY reviewID, asin, reviewerName, text, filtered_words, sentiment, source, score
                            ORDER BY "timestamp" NULLS LAST, record_id) AS place
  FROM prediction_store)
WHERE place = 1
"""


def product_sentiment_trend(spark: SparkSession, tables_dir: str, days: int | None = 30,
                            as_of=REPORT_DATE) -> DataFrame:
    """Stored predictions per product and UTC day over a look-back window."""
    return reports.product_sentiment_trend(_history(spark, tables_dir), days, as_of)


PRODUCT_SENTIMENT_TREND_SQL = """
SELECT asin, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'unknown') AS unknown,
       count(*) AS total
FROM prediction_store
WHERE "timestamp" >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 720 HOUR
GROUP BY 1, 2
"""


def keyword_lift_by_sentiment(spark: SparkSession, tables_dir: str, days: int | None = None,
                              as_of=REPORT_DATE, k: int = 10, min_count: int = 5) -> DataFrame:
    """The ten keywords most characteristic of each sentiment, by lift."""
    return reports.keyword_lift_by_sentiment(_history(spark, tables_dir), days, as_of, k, min_count)


KEYWORD_LIFT_BY_SENTIMENT_SQL = """
WITH w AS (SELECT sentiment, unnest(filtered_words) AS word FROM prediction_store),
c AS (SELECT sentiment, word, count(*) AS count FROM w GROUP BY sentiment, word),
o AS (SELECT sum(count) AS overall FROM c),
pw AS (SELECT word, sum(count) AS word_total FROM c GROUP BY word),
ps AS (SELECT sentiment, sum(count) AS sentiment_total FROM c
       WHERE sentiment IN ('negative', 'neutral', 'positive') GROUP BY sentiment),
l AS (
  SELECT c.sentiment, c.word, c.count,
         (c.count::DOUBLE / ps.sentiment_total) / (pw.word_total::DOUBLE / o.overall) AS lift
  FROM c JOIN pw USING (word) JOIN ps USING (sentiment), o
  WHERE pw.word_total >= 5),
r AS (
  SELECT sentiment,
         CAST(row_number() OVER (PARTITION BY sentiment ORDER BY lift DESC, count DESC, word) AS INTEGER) AS rank,
         word, count, lift
  FROM l)
SELECT * FROM r WHERE rank <= 10
"""


def product_negative_alerts(spark: SparkSession, tables_dir: str, min_predictions: int = 5, min_z: float = 3.29) -> DataFrame:
    """Weeks in which a product gets far more negative predictions than before, to notice a bad batch early."""
    return reports.negative_alerts(_history(spark, tables_dir), min_predictions, min_z)


PRODUCT_NEGATIVE_ALERTS_SQL = """
WITH d AS (
  SELECT asin, CAST(timezone('UTC', "timestamp") AS DATE) AS day, sentiment FROM prediction_store
  WHERE asin IS NOT NULL AND "timestamp" IS NOT NULL AND sentiment IN ('negative', 'neutral', 'positive')),
w AS (
  SELECT asin, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week_start, count(*) AS predictions,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative
  FROM d GROUP BY ALL),
p AS (
  SELECT w.*, CAST(coalesce(sum(o.predictions), 0) AS BIGINT) AS past_predictions,
         CAST(coalesce(sum(o.negative), 0) AS BIGINT) AS past_negative
  FROM w LEFT JOIN w o ON o.asin = w.asin AND o.week_start < w.week_start GROUP BY ALL),
q AS (SELECT *, (negative + past_negative) / (predictions + past_predictions) AS q FROM p),
z AS (
  SELECT * EXCLUDE (q), CASE WHEN past_predictions > 0 AND q > 0 AND q < 1 THEN
           (negative / predictions - past_negative / past_predictions)
           / sqrt(q * (1 - q) * (1 / predictions + 1 / past_predictions)) END AS z
  FROM q)
SELECT *, predictions >= 5 AND coalesce(z >= 3.29, false) AS alert FROM z
"""
