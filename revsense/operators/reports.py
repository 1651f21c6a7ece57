"""Dashboard reports over the prediction history.

Each report is one aggregate over the history table: filters on literal
cutoffs reach the Parquet scan, group-bys combine map-side, pivots are
conditional counts in a single pass, and top-k results use Spark's
distributed top-k (``TakeOrderedAndProject`` or a window group limit) rather
than a full sort.

Sentiment and source values are compared exactly as stored (case-sensitive,
untrimmed; null and '' are values of their own) unless a report says
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.functions.labels import LABEL_NAMES, UNKNOWN, is_rated, label_name, rating_to_label
from revsense.operators.ordering import range_positions
from revsense.functions.timefmt import (
    as_instant, bucket_label, display_time, lookback_cutoff, normalize_interval, time_bucket, utc_date,
)

SENTIMENTS = ("positive", "neutral", "negative")
ALL_SENTIMENTS = (*SENTIMENTS, UNKNOWN)
UNKNOWN_SOURCE = "Unknown"


def latest_timestamp(history: DataFrame) -> Column:
    """Scalar subquery: the newest stored timestamp (a data-derived report date)."""
    return history.agg(F.max("timestamp")).scalar()


def resolve_as_of(history: DataFrame, as_of) -> Column:
    """A report date: a given instant, 'latest' for the newest stored time, or
    the current time when None (the live dashboard's behaviour)."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str) and as_of == "latest":
        return latest_timestamp(history)
    return as_instant(as_of)


def lookback(history: DataFrame, days: int | None, as_of=None,
             zero_means_all: bool = True) -> DataFrame:
    """Keep rows with timestamp >= as_of - days x 24 h (inclusive, no upper bound).

    ``days`` None means no time filter; ``days`` 0 means no filter when
    ``zero_means_all`` and a cutoff of ``as_of`` itself otherwise. Any
    applied cutoff drops null timestamps.
    """
    if days is None or (days == 0 and zero_means_all):
        return history
    if days < 0:
        raise ValueError("days must not be negative")
    cutoff = lookback_cutoff(resolve_as_of(history, as_of), days)
    kept = history.filter(F.col("timestamp") >= cutoff)
    if "ingest_date" in history.columns:
        # History written by the stream jobs is partitioned by the UTC date of
        # its timestamp; the implied date bound lets the scan skip old folders.
        kept = kept.filter(F.col("ingest_date") >= utc_date(cutoff))
    return kept


def filter_sentiment(history: DataFrame, sentiment: str | None) -> DataFrame:
    """Exact, case-sensitive sentiment filter; None or '' means no filter."""
    if not sentiment:
        return history
    return history.filter(F.col("sentiment") == sentiment)


def count_if_equal(c: str, value: str) -> Column:
    return F.count_if(F.col(c) == value).cast("long")


def sentiment_counts(history: DataFrame, days: int | None = None, as_of=None) -> DataFrame:
    """Rows per sentiment value, optionally within a look-back window."""
    return (lookback(history, days, as_of)
            .groupBy("sentiment").agg(F.count(F.lit(1)).cast("long").alias("count")))


def sentiment_over_time(history: DataFrame, days: int | None = 30, interval: str = "day",
                        as_of=None) -> DataFrame:
    """Rows per (time bucket, sentiment) in the window, buckets ascending.

    ``days`` 0 means a cutoff of ``as_of``; None means all time. Null
    timestamps are always dropped; empty pairs have no row.
    """
    kept = lookback(history, days, as_of, zero_means_all=False) \
        .filter(F.col("timestamp").isNotNull())
    return (kept.groupBy(time_bucket(F.col("timestamp"), interval).alias("bucket"), "sentiment")
            .agg(F.count(F.lit(1)).cast("long").alias("count"))
            .orderBy("bucket", F.asc_nulls_first("sentiment")))


def sentiment_by_source(history: DataFrame) -> DataFrame:
    """Rows per (source, sentiment) over all history, largest first."""
    return (history.groupBy("source", "sentiment")
            .agg(F.count(F.lit(1)).cast("long").alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("source"), F.asc_nulls_first("sentiment")))


def overview_stats(history: DataFrame) -> DataFrame:
    """One row: totals per sentiment, mean score and latest timestamp.

    The mean is null when rows exist but none has a score, and 0.0 on an
    empty table; all figures come from a single aggregate.
    """
    total = F.count(F.lit(1))
    return history.agg(
        total.cast("long").alias("total"),
        *[count_if_equal("sentiment", s).alias(s) for s in ("negative", "neutral", "positive", UNKNOWN)],
        F.when(total == 0, F.lit(0.0)).otherwise(F.avg("score")).alias("avg_score"),
        F.max("timestamp").alias("latest_timestamp"),
    )


def rounded_percent(n: Column, total: Column) -> Column:
    """floor(n / total * 100 + 0.5) in double precision, 0 when total is 0
    (29 of 200 gives 14, as half-up rounding of the double 14.499... does)."""
    pct = F.floor(n.cast("double") / total.cast("double") * F.lit(100.0) + F.lit(0.5))
    return F.when(total > 0, pct).otherwise(F.lit(0)).cast("int")


def sentiment_shares(history: DataFrame) -> DataFrame:
    """One row: total rows and whole-number percent positive, neutral, negative."""
    counts = history.agg(F.count(F.lit(1)).cast("long").alias("total"),
                         *[count_if_equal("sentiment", s).alias(s) for s in SENTIMENTS])
    return counts.select("total", *[rounded_percent(F.col(s), F.col("total")).alias(f"pct_{s}")
                                    for s in SENTIMENTS])


def sentiment_label(c: str = "sentiment") -> Column:
    """Stored sentiment with null and '' shown as 'Unknown'."""
    s = F.col(c)
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN_SOURCE)).otherwise(s)


def sentiment_distribution(history: DataFrame, days: int | None = None, as_of=None) -> DataFrame:
    """Per sentiment label: count, window total and whole-number percent.

    The total adds up the few grouped counts, so the history is read once.
    Rows are ordered positive, neutral, negative, others.
    """
    kept = lookback(history, days, as_of)
    order = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in SENTIMENTS]),
                                        F.col("sentiment")), F.lit(len(SENTIMENTS) + 1))
    return (kept.groupBy(sentiment_label().alias("sentiment"))
            .agg(F.count(F.lit(1)).cast("long").alias("count"))
            .withColumn("total", F.sum("count").over(Window.partitionBy()))
            .withColumn("percent", rounded_percent(F.col("count"), F.col("total")))
            .orderBy(order, "sentiment"))


def prediction_accuracy(history: DataFrame, interval: str = "day") -> DataFrame:
    """How often stored predictions agree with the star ratings that customers gave.

    One row per time bucket and true class (0, 1, 2, from the rating) with its
    rated predictions, those whose sentiment names that class, and their
    share. Records without a timestamp or a rating are left out; a sentiment
    that is missing, unknown or spelt otherwise is not correct.
    """
    label = rating_to_label("score")
    return (history.filter(F.col("timestamp").isNotNull() & is_rated("score"))
            .groupBy(time_bucket(F.col("timestamp"), interval).alias("bucket"), label.cast("int").alias("label"))
            .agg(F.count(F.lit(1)).alias("rated"), F.count_if(F.col("sentiment") == label_name(label)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rated")))


def deduplicate_history(history: DataFrame) -> DataFrame:
    """One record per prediction that redelivered messages stored repeatedly.

    Records that agree in all but ``record_id`` and ``timestamp`` are copies,
    however far apart; the earliest stays (no timestamp counts as latest, then
    the lowest id), with the number of ``copies``. Copies combine in each task
    before the shuffle, so a much repeated record is no hot spot.
    """
    content = [c for c in history.columns if c not in ("record_id", "timestamp")]
    order = F.struct(F.col("timestamp").isNull().alias("undated"), "timestamp", "record_id")
    return (history.groupBy(*content).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
            .withColumns({c: F.col(f"first.{c}") for c in ("record_id", "timestamp")})
            .select(*history.columns, "copies"))


def trend_matrix(history: DataFrame, days: int | None = 30, interval: str = "day",
                 as_of=None) -> DataFrame:
    """One row per time bucket with a zero-filled count per sentiment.

    A conditional count per sentiment replaces a pivot: one aggregation pass,
    a fixed schema, and buckets whose rows have other sentiments still show.
    """
    interval = normalize_interval(interval)
    kept = lookback(history, days, as_of, zero_means_all=False) \
        .filter(F.col("timestamp").isNotNull())
    ts = F.col("timestamp")
    return (kept.groupBy(time_bucket(ts, interval).alias("bucket"),
                         bucket_label(ts, interval).alias("label"))
            .agg(*[count_if_equal("sentiment", s).alias(s) for s in ALL_SENTIMENTS])
            .orderBy("bucket"))


def source_label(c: str = "source") -> Column:
    """Stored source with null and '' shown as 'Unknown'."""
    s = F.col(c)
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN_SOURCE)).otherwise(s)


def source_matrix(history: DataFrame) -> DataFrame:
    """One row per source label with zero-filled positive, neutral, negative counts.

    Null, '' and a stored 'Unknown' form one row and their counts add up.
    """
    return (history.groupBy(source_label().alias("source"))
            .agg(*[count_if_equal("sentiment", s).alias(s) for s in SENTIMENTS]))


def sentiment_by_product(history: DataFrame) -> DataFrame:
    """One row per product with zero-filled counts per sentiment and its total.

    A product holding a large share of the history costs one partial row per
    task: the counts combine map-side before the shuffle.
    """
    return (history.groupBy("asin")
            .agg(*[count_if_equal("sentiment", s).alias(s) for s in ALL_SENTIMENTS],
                 F.count(F.lit(1)).cast("long").alias("total")))


def product_sentiment_trend(history: DataFrame, days: int | None = 30, as_of=None) -> DataFrame:
    """Per product and UTC day in the window: zero-filled counts per sentiment.

    One aggregation by (product, day) with conditional counts; a product that
    holds a large share of the rows costs one partial row per task and day.
    """
    kept = lookback(history, days, as_of, zero_means_all=False) \
        .filter(F.col("timestamp").isNotNull())
    return (kept.groupBy("asin", utc_date(F.col("timestamp")).alias("day"))
            .agg(*[count_if_equal("sentiment", s).alias(s) for s in ALL_SENTIMENTS],
                 F.count(F.lit(1)).cast("long").alias("total")))


def newest_first() -> list[Column]:
    return [F.desc_nulls_last("timestamp"), F.asc("record_id")]


def recent_reviews(history: DataFrame, sentiment: str | None = None, limit: int = 10) -> DataFrame:
    """The newest whole records with ``rank`` 1, 2, ...; ``limit`` 0 means all.

    Ties on time are broken by record id. A positive limit is a distributed
    top-k whose result (at most ``limit`` rows) is then numbered; without a
    limit, ranks come from range partitions and per-partition offsets, so no
    task holds the whole table, even when one day holds most rows.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    rows = filter_sentiment(history, sentiment)
    if limit > 0:
        top = rows.orderBy(*newest_first()).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))
    ranked = range_positions(rows, order=newest_first(), out="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def review_feed(recent: DataFrame) -> DataFrame:
    """Display rows for the feed: labels for source, sentiment, time and text."""
    s, t = F.col("sentiment"), F.col("text")
    return recent.select(
        "record_id", F.col("rank").cast("int").alias("rank"),
        source_label().alias("source_label"),
        F.when(s.isNull() | (s == ""), F.lit("NEUTRAL")).otherwise(F.upper(s)).alias("sentiment_label"),
        F.when(F.col("timestamp").isNull(), F.lit("N/A"))
        .otherwise(display_time(F.col("timestamp"))).alias("time_label"),
        F.when(t.isNull() | (t == ""), F.lit("No content")).otherwise(t).alias("text_label"),
    )


def explode_keywords(history: DataFrame) -> DataFrame:
    """One row per stored keyword occurrence, in array order (position from 1)."""
    return history.select("record_id", F.posexplode("filtered_words").alias("pos", "word"),
                          "sentiment", "timestamp") \
        .select("record_id", (F.col("pos") + 1).cast("int").alias("position"), "word",
                "sentiment", "timestamp")


def keyword_counts(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return (history.select(*by, F.explode("filtered_words").alias("word"))
            .groupBy(*by, "word").agg(F.count(F.lit(1)).cast("long").alias("count")))


def top_keywords(history: DataFrame, sentiment: str | None = None, days: int | None = None,
                 as_of=None, k: int = 10) -> DataFrame:
    """The k most frequent stored keywords (ties: word ascending), ranked 1..k.

    Repeats within a record count again; the empty string is a word.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    kept = filter_sentiment(lookback(history, days, as_of), sentiment)
    order = [F.desc("count"), F.asc("word")]
    top = keyword_counts(kept).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "count")


def top_keywords_by_sentiment(history: DataFrame, days: int | None = None, as_of=None,
                              k: int = 10) -> DataFrame:
    """Top k keywords for each of negative, neutral and positive in one job.

    The rank filter lets Spark insert a partial window group limit before the
    shuffle, so each task forwards at most k words per sentiment.
    """
    kept = lookback(history, days, as_of).filter(F.col("sentiment").isin(*LABEL_NAMES.values()))
    order = Window.partitionBy("sentiment").orderBy(F.desc("count"), F.asc("word"))
    return (keyword_counts(kept, ("sentiment",))
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("sentiment", "rank", "word", "count"))


def keyword_lift_by_sentiment(history: DataFrame, days: int | None = None, as_of=None,
                              k: int = 10, min_count: int = 5) -> DataFrame:
    """The keywords most characteristic of each sentiment.

    lift = (occurrences in the sentiment / keyword occurrences of the
    sentiment) / (occurrences overall / keyword occurrences overall), for words
    seen at least ``min_count`` times overall; the top ``k`` per negative,
    neutral and positive by lift, then count, then word. One aggregate by word
    holds every count, and the totals add up its rows.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    names = list(LABEL_NAMES.values())
    words = explode_keywords(lookback(history, days, as_of)).groupBy("word").agg(
        F.count(F.lit(1)).alias("overall"), *[count_if_equal("sentiment", s).alias(s) for s in names])
    totals = words.agg(F.struct(*[F.sum(c).alias(c) for c in ("overall", *names)])).scalar()
    cells = F.array(*[F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("count"),
                               totals[s].alias("sentiment_total")) for s in names])
    lift = (F.col("count") / F.col("sentiment_total")) / (F.col("overall") / totals["overall"])
    order = Window.partitionBy("sentiment").orderBy(F.desc("lift"), F.desc("count"), F.asc("word"))
    return (words.filter(F.col("overall") >= min_count)
            .select("word", "overall", F.inline(cells)).filter("count > 0")
            .withColumn("lift", lift.cast("double"))
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("sentiment", "rank", "word", "count", "lift"))


def negative_alerts(history: DataFrame, min_predictions: int = 5, min_z: float = 3.29) -> DataFrame:
    """Each product's share of negative predictions per week against all its earlier weeks.

    Weeks start on Sunday, 00:00 UTC. ``z`` compares the two shares by their
    pooled standard error; it is null without earlier weeks and where all
    predictions agree. A week alerts with at least ``min_predictions`` and a
    ``z`` of at least ``min_z``. Only rows with a product, a time and one of the
    three sentiments count. Past weeks are summed over weekly counts, so a hot
    product costs one row per week there.
    """
    day = utc_date(F.col("timestamp"))
    weeks = (history.filter(F.col("asin").isNotNull() & F.col("timestamp").isNotNull() & F.col("sentiment").isin(*SENTIMENTS))
             .groupBy("asin", F.date_sub(day, F.dayofweek(day) - 1).alias("week_start"))
             .agg(F.count(F.lit(1)).alias("predictions"), count_if_equal("sentiment", "negative").alias("negative")))
    past = Window.partitionBy("asin").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    n, x, past_n, past_x = (F.col(c) for c in ("predictions", "negative", "past_predictions", "past_negative"))
    pooled = (x + past_x) / (n + past_n)
    z = (x / n - past_x / past_n) / F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / past_n))
    return (weeks.withColumns({f"past_{c}": F.coalesce(F.sum(c).over(past), F.lit(0)) for c in ("predictions", "negative")})
            .withColumn("z", F.when((past_n > 0) & (x + past_x > 0) & (x + past_x < n + past_n), z))
            .withColumn("alert", (n >= min_predictions) & F.coalesce(F.col("z") >= min_z, F.lit(False))))


def time_buckets(history: DataFrame, interval: str = "day") -> DataFrame:
    """Each record's UTC time bucket (null for a null timestamp)."""
    return history.select("record_id", time_bucket(F.col("timestamp"), interval).alias("bucket"))


def bucket_labels(history: DataFrame, interval: str = "day") -> DataFrame:
    """One row per distinct non-null bucket with its chart label."""
    ts = F.col("timestamp")
    return (history.filter(ts.isNotNull())
            .select(time_bucket(ts, interval).alias("bucket"), bucket_label(ts, interval).alias("label"))
            .distinct())
