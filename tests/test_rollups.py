import datetime as dt

import pytest
from pyspark.sql import functions as F

from revsense.functions.timefmt import utc_date
from revsense.operators import reports, rollups
from revsense.schemas import PREDICTION_RECORD
from revsense.session import materialize, work_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def histories(spark, sf01):
    plain = spark.read.schema(PREDICTION_RECORD).parquet(f"{sf01}/prediction_store.parquet")
    partitioned = materialize(plain.withColumn("ingest_date", utc_date(F.col("timestamp"))),
                              f"{work_dir(spark, 't-rollup')}/history")
    return plain, partitioned


AS_OFS = ["latest", dt.datetime(2024, 11, 3, 17, 42, 13, 500000, tzinfo=dt.timezone.utc)]


@pytest.mark.parametrize("as_of", AS_OFS)
@pytest.mark.parametrize("days", [None, 0, 1, 7, 30])
def test_windowed_counts_equal_history_reports(spark, histories, days, as_of):
    for history in histories:
        rollup = rollups.activity_rollup(history)
        assert rows_of(rollups.sentiment_counts(rollup, history, days, as_of)) == \
            rows_of(reports.sentiment_counts(history, days, as_of))
        for interval in ("hour", "day", "week", "month"):
            assert rows_of(rollups.sentiment_over_time(rollup, history, days, interval, as_of)) == \
                rows_of(reports.sentiment_over_time(history, days, interval, as_of))


def test_all_time_reports_equal_history_reports(spark, histories):
    for history in histories:
        rollup = rollups.activity_rollup(history)
        assert rows_of(rollups.sentiment_by_source(rollup)) == rows_of(reports.sentiment_by_source(history))
        assert rows_of(rollups.source_matrix(rollup)) == rows_of(reports.source_matrix(history))
        a = rollups.overview_stats(rollup).collect()[0]
        b = reports.overview_stats(history).collect()[0]
        assert a.avg_score == pytest.approx(b.avg_score, rel=1e-12)
        assert tuple(a)[:5] + (a.latest_timestamp,) == tuple(b)[:5] + (b.latest_timestamp,)


@pytest.mark.parametrize("sentiment", [None, "negative", "Positive", "nothing"])
@pytest.mark.parametrize("limit", [1, 10, 5000])
def test_recent_reviews_equal_history_reports(spark, histories, sentiment, limit):
    for history in histories:
        rollup = rollups.activity_rollup(history)
        got = rollups.recent_reviews(rollup, history, sentiment, limit)
        want = reports.recent_reviews(history, sentiment, limit)
        assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("as_of", AS_OFS)
@pytest.mark.parametrize("days", [None, 0, 1, 30])
@pytest.mark.parametrize("sentiment", [None, "positive"])
def test_top_keywords_equal_history_reports(spark, histories, days, as_of, sentiment):
    for history in histories:
        got = rollups.top_keywords(rollups.daily_keyword_counts(history), history, sentiment, days, as_of)
        assert rows_of(got) == rows_of(reports.top_keywords(history, sentiment, days, as_of))
