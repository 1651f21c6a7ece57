"""Dashboard reports from an hourly activity rollup instead of the full history.

The rollup holds, per (UTC hour, sentiment, source), the row count, the sum
and count of scores and the latest timestamp. Its size grows with hours x
sentiments x sources, not with the history, so a stream can keep it as state
and refresh the dashboard every minute without rescanning stored
predictions. Results equal the history-based reports in
:mod:`revsense.operators.reports`:

* all-time counts, the source breakdown and the overview come from the
  rollup alone;
* a look-back window is the sum of the rollup's full hours after the cutoff
  plus an exact count of the history rows in the one partial hour at the
  cutoff (a scan of one date partition);
* the newest reviews come from a history scan limited to the newest hours
  that the rollup shows hold at least ``limit`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.functions.labels import UNKNOWN
from revsense.functions.timefmt import (
    MICROS_PER_DAY, MICROS_PER_HOUR, as_instant, lookback_cutoff, normalize_interval, time_bucket, utc_date,
)
from revsense.operators import reports


def hour_index(ts: Column) -> Column:
    """Hours since the epoch (UTC) of an instant; null for null."""
    m = F.unix_micros(ts)
    return ((m - F.pmod(m, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_start(h: Column) -> Column:
    return F.timestamp_micros(h * F.lit(MICROS_PER_HOUR))


def activity_rollup(history: DataFrame) -> DataFrame:
    """Per (hour, sentiment, source): rows, score sum and count, latest timestamp.

    Works on a batch table or a stream (as a stateful aggregation).
    """
    return history.groupBy(hour_index(F.col("timestamp")).alias("hour"), "sentiment", "source").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sum("score").alias("score_sum"),
        F.count("score").cast("long").alias("score_n"),
        F.max("timestamp").alias("latest"))


def merge_activity(rollups: DataFrame) -> DataFrame:
    """One rollup of the rows of several."""
    return rollups.groupBy("hour", "sentiment", "source").agg(
        F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"), F.max("latest").alias("latest"))


def daily_keyword_counts(history: DataFrame) -> DataFrame:
    """Occurrences of each stored keyword per UTC day and sentiment; the day is null where the timestamp is."""
    return (history.select(utc_date(F.col("timestamp")).alias("day"), "sentiment",
                           F.explode("filtered_words").alias("word"))
            .groupBy("day", "sentiment", "word").agg(F.count(F.lit(1)).cast("long").alias("count")))


def merge_keyword_counts(counts: DataFrame) -> DataFrame:
    """One table of daily keyword counts from several."""
    return counts.groupBy("day", "sentiment", "word").agg(F.sum("count").alias("count"))


def top_keywords(counts: DataFrame, history: DataFrame, sentiment: str | None = None,
                 days: int | None = None, as_of=None, k: int = 10) -> DataFrame:
    """Same result as :func:`revsense.operators.reports.top_keywords`, from daily keyword counts.

    A window adds up its whole days and counts the history only for the part
    of a day at its start.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    if days:
        if days < 0:
            raise ValueError("days must not be negative")
        cutoff = lookback_cutoff(reports.resolve_as_of(history, as_of), days)
        first_day = F.ceil(F.unix_micros(cutoff) / F.lit(MICROS_PER_DAY)).cast("int")
        partial = history.filter((F.col("timestamp") >= cutoff) &
                                 (F.col("timestamp") < F.timestamp_micros(first_day * F.lit(MICROS_PER_DAY))))
        if "ingest_date" in history.columns:
            partial = partial.filter(F.col("ingest_date") == utc_date(cutoff))
        counts = counts.filter(F.col("day") >= F.date_from_unix_date(first_day)).unionByName(daily_keyword_counts(partial))
    order = [F.desc("count"), F.asc("word")]
    top = (reports.filter_sentiment(counts, sentiment).groupBy("word")
           .agg(F.sum("count").alias("count")).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def _as_of(rollup: DataFrame, as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str) and as_of == "latest":
        return rollup.agg(F.max("latest")).scalar()
    return as_instant(as_of)


def _edge_rows(history: DataFrame, cutoff: Column, first_full_hour: Column) -> DataFrame:
    """History rows at or after the cutoff but before the first full hour."""
    end = hour_start(first_full_hour)
    rows = history.filter((F.col("timestamp") >= cutoff) & (F.col("timestamp") < end))
    if "ingest_date" in history.columns:
        rows = rows.filter(F.col("ingest_date").between(utc_date(cutoff), utc_date(end)))
    return rows


def counts_since(rollup: DataFrame, history: DataFrame, cutoff: Column,
                 keys: list[tuple[str, Column, Column]]) -> DataFrame:
    """Row counts by ``keys`` for timestamps >= cutoff.

    Each key is (name, expression over a rollup hour, expression over a
    history row); both expressions must agree for rows of the same hour.
    """
    first_full = F.ceil(F.unix_micros(cutoff) / F.lit(MICROS_PER_HOUR)).cast("long")
    full = (rollup.filter(F.col("hour") >= first_full)
            .groupBy(*[r.alias(k) for k, r, _ in keys]).agg(F.sum("n").alias("count")))
    edge = (_edge_rows(history, cutoff, first_full)
            .groupBy(*[h.alias(k) for k, _, h in keys]).agg(F.count(F.lit(1)).alias("count")))
    return (full.unionByName(edge).groupBy(*[k for k, _, _ in keys])
            .agg(F.sum("count").cast("long").alias("count")))


def _sentiment_key() -> tuple[str, Column, Column]:
    return ("sentiment", F.col("sentiment"), F.col("sentiment"))


def sentiment_counts(rollup: DataFrame, history: DataFrame, days: int | None = None,
                     as_of=None) -> DataFrame:
    """Same result as :func:`revsense.operators.reports.sentiment_counts`."""
    if days is None or days == 0:
        return rollup.groupBy("sentiment").agg(F.sum("n").cast("long").alias("count"))
    if days < 0:
        raise ValueError("days must not be negative")
    cutoff = lookback_cutoff(_as_of(rollup, as_of), days)
    return counts_since(rollup, history, cutoff, [_sentiment_key()])


def sentiment_over_time(rollup: DataFrame, history: DataFrame, days: int | None = 30,
                        interval: str = "day", as_of=None) -> DataFrame:
    """Same result as :func:`revsense.operators.reports.sentiment_over_time`."""
    interval = normalize_interval(interval)
    keys = [("bucket", time_bucket(hour_start(F.col("hour")), interval),
             time_bucket(F.col("timestamp"), interval)), _sentiment_key()]
    if days is None:
        counts = (rollup.filter(F.col("hour").isNotNull())
                  .groupBy(*[r.alias(k) for k, r, _ in keys])
                  .agg(F.sum("n").cast("long").alias("count")))
    else:
        if days < 0:
            raise ValueError("days must not be negative")
        counts = counts_since(rollup, history, lookback_cutoff(_as_of(rollup, as_of), days), keys)
    return counts.select("bucket", "sentiment", "count").orderBy("bucket", F.asc_nulls_first("sentiment"))


def sentiment_by_source(rollup: DataFrame) -> DataFrame:
    """Same result as :func:`revsense.operators.reports.sentiment_by_source`."""
    return (rollup.groupBy("source", "sentiment").agg(F.sum("n").cast("long").alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("source"), F.asc_nulls_first("sentiment")))


def overview_stats(rollup: DataFrame) -> DataFrame:
    """Same result as :func:`revsense.operators.reports.overview_stats` (the mean
    may differ in the last bits, being summed in another order)."""
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")

    def named(s: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("sentiment") == s, F.col("n"))), F.lit(0)).cast("long")

    return rollup.agg(
        total.alias("total"),
        *[named(s).alias(s) for s in ("negative", "neutral", "positive", UNKNOWN)],
        F.when(total == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.sum("score_sum"), F.sum("score_n").cast("double"))).alias("avg_score"),
        F.max("latest").alias("latest_timestamp"))


def recent_reviews(rollup: DataFrame, history: DataFrame, sentiment: str | None = None,
                   limit: int = 10) -> DataFrame:
    """Same result as :func:`revsense.operators.reports.recent_reviews` for a
    positive limit, scanning only the newest hours that can hold the answer.

    Rows with a null timestamp rank last, so they are read only when fewer
    than ``limit`` rows have a timestamp.
    """
    if limit <= 0:
        return reports.recent_reviews(history, sentiment, limit)
    rows = rollup if not sentiment else rollup.filter(F.col("sentiment") == sentiment)
    per_hour = rows.filter(F.col("hour").isNotNull()).groupBy("hour").agg(F.sum("n").alias("n"))
    newest = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    enough = per_hour.withColumn("cum", F.sum("n").over(newest)) \
        .filter(F.col("cum") >= limit).agg(F.max("hour")).scalar()
    start = hour_start(enough)
    keep = F.when(enough.isNull(), F.lit(True)).otherwise(F.col("timestamp") >= start)
    candidates = history.filter(keep)
    if "ingest_date" in history.columns:
        candidates = candidates.filter(
            F.when(enough.isNull(), F.lit(True)).otherwise(F.col("ingest_date") >= utc_date(start)))
    return reports.recent_reviews(candidates, sentiment, limit)


def source_matrix(rollup: DataFrame) -> DataFrame:
    """Same result as :func:`revsense.operators.reports.source_matrix`."""
    return rollup.groupBy(reports.source_label().alias("source")).agg(
        *[F.coalesce(F.sum(F.when(F.col("sentiment") == s, F.col("n"))), F.lit(0)).cast("long").alias(s)
          for s in reports.SENTIMENTS])


def dashboard(rollup: DataFrame, keywords: DataFrame, history: DataFrame, days: int | None = None,
              sentiment: str | None = None, interval: str = "day", as_of=None) -> dict[str, DataFrame]:
    """The six dashboard reports for one set of filters, from running counts.

    ``days`` reaches the counts, the trend (30 days when no window is chosen)
    and the keywords; ``sentiment`` reaches the recent reviews and keywords.
    Top keywords come from ``keywords``, the daily keyword counts.
    """
    return {
        "sentiment_counts": sentiment_counts(rollup, history, days, as_of),
        "sentiment_over_time": sentiment_over_time(rollup, history, days or 30, interval, as_of),
        "recent_reviews": recent_reviews(rollup, history, sentiment, 10),
        "top_keywords": top_keywords(keywords, history, sentiment, days,
                                     _as_of(rollup, as_of) if days else None),
        "sentiment_by_source": sentiment_by_source(rollup),
        "overview_stats": overview_stats(rollup),
    }
