import datetime as dt

import pytest

from revsense.operators import reports
from revsense.schemas import PREDICTION_RECORD


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def history(spark, rows):
    """Made-up stored predictions: (record_id, sentiment, timestamp, source, score, words)."""
    full = [(rid, "A1", "B1", None, "t", words, s, ts, src, score)
            for rid, s, ts, src, score, words in rows]
    return spark.createDataFrame(full, PREDICTION_RECORD)


def test_empty_history(spark):
    h = history(spark, [])
    o = reports.overview_stats(h).collect()[0]
    assert (o.total, o.negative, o.avg_score, o.latest_timestamp) == (0, 0, 0.0, None)
    s = reports.sentiment_shares(h).collect()[0]
    assert tuple(s) == (0, 0, 0, 0)
    assert reports.sentiment_counts(h).count() == 0
    assert reports.sentiment_distribution(h).count() == 0
    assert reports.top_keywords(h).count() == 0


def test_shares_round_like_the_dashboard(spark):
    rows = [(f"r{i}", "positive" if i < 29 else "neutral", None, None, None, None) for i in range(200)]
    s = reports.sentiment_shares(history(spark, rows)).collect()[0]
    assert (s.total, s.pct_positive, s.pct_neutral, s.pct_negative) == (200, 14, 86, 0)
    rows = [(f"r{i}", "negative" if i == 0 else "Positive", None, None, None, None) for i in range(8)]
    s = reports.sentiment_shares(history(spark, rows)).collect()[0]
    assert (s.pct_negative, s.pct_positive) == (13, 0)


def test_mean_score_is_null_without_scores(spark):
    rows = [("a", "positive", utc(2024, 1, 1), "web", None, None)]
    assert reports.overview_stats(history(spark, rows)).collect()[0].avg_score is None


def test_lookback_is_inclusive_and_open_ended(spark):
    as_of = utc(2024, 3, 1)
    rows = [("at_cutoff", "positive", utc(2024, 2, 24), "web", 1.0, None),
            ("before", "positive", utc(2024, 2, 23, 23, 59, 59), "web", 1.0, None),
            ("future", "negative", utc(2024, 5, 1), "web", 1.0, None),
            ("no_time", "neutral", None, "web", 1.0, None)]
    h = history(spark, rows)
    got = {r.sentiment: r["count"] for r in reports.sentiment_counts(h, 6, as_of).collect()}
    assert got == {"positive": 1, "negative": 1}
    assert reports.sentiment_counts(h, 0, as_of).count() == 3
    trend = reports.sentiment_over_time(h, 0, "day", as_of).collect()
    assert [(r.bucket, r.sentiment) for r in trend] == [("2024-05-01", "negative")]
    all_time = reports.sentiment_over_time(h, None, "month", as_of).collect()
    assert sum(r["count"] for r in all_time) == 3


def test_recent_reviews_without_limit_matches_brute_force(spark):
    stamps = [utc(2024, 1, 1 + i % 5, i % 3) for i in range(40)] + [None, None]
    rows = [(f"r{i:03d}", "positive", ts, "web", None, None) for i, ts in enumerate(stamps)]
    got = [(r.rank, r.record_id) for r in reports.recent_reviews(history(spark, rows), limit=0).collect()]
    key = lambda r: (r[2] is None, -(r[2].timestamp() if r[2] else 0), r[0])
    want = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=key))]
    assert sorted(got) == want
    top = [(r.rank, r.record_id) for r in reports.recent_reviews(history(spark, rows), limit=5).collect()]
    assert sorted(top) == want[:5]
    with pytest.raises(ValueError):
        reports.recent_reviews(history(spark, rows), limit=-1)


def test_top_keywords_ties_and_empty_word(spark):
    rows = [("a", "positive", utc(2024, 1, 1), "web", None, ["b", "a", "", "a"]),
            ("b", "negative", utc(2024, 1, 2), "web", None, ["b", "", "c"]),
            ("c", "negative", utc(2024, 1, 2), "web", None, []),
            ("d", "negative", utc(2024, 1, 2), "web", None, None)]
    h = history(spark, rows)
    got = [tuple(r) for r in reports.top_keywords(h, k=3).collect()]
    assert sorted(got) == [(1, "", 2), (2, "a", 2), (3, "b", 2)]
    neg = [tuple(r) for r in reports.top_keywords(h, sentiment="negative").collect()]
    assert sorted(neg) == [(1, "", 1), (2, "b", 1), (3, "c", 1)]
    by = sorted(tuple(r) for r in reports.top_keywords_by_sentiment(h).collect())
    assert ("neutral", 1, "a", 1) not in by and ("positive", 1, "a", 2) in by


def test_source_and_sentiment_labels(spark):
    rows = [("a", None, utc(2024, 1, 1), None, None, None), ("b", "", utc(2024, 1, 1), "", None, None),
            ("c", "Unknown", utc(2024, 1, 1), "Unknown", None, None),
            ("d", "positive", utc(2024, 1, 1), " web ", None, None)]
    h = history(spark, rows)
    dist = {r.sentiment: (r["count"], r.total, r.percent) for r in reports.sentiment_distribution(h).collect()}
    assert dist == {"Unknown": (3, 4, 75), "positive": (1, 4, 25)}
    src = {r.source: (r.positive, r.neutral, r.negative) for r in reports.source_matrix(h).collect()}
    assert src == {"Unknown": (0, 0, 0), " web ": (1, 0, 0)}
    feed = {r.record_id: r for r in reports.review_feed(reports.recent_reviews(h)).collect()}
    assert feed["a"].sentiment_label == "NEUTRAL" and feed["d"].sentiment_label == "POSITIVE"
    assert feed["b"].source_label == "Unknown" and feed["a"].time_label == "Jan 1, 2024 12:00 AM"
