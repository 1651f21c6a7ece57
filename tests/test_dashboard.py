import os
import threading

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from revsense.functions.timefmt import as_instant
from revsense.operators import reports, rollups
from revsense.plans import streams
from revsense.schemas import PREDICTION_RECORD
from revsense.session import work_dir
from revsense.sources.tables import read_table
from revsense.sources.versions import VersionedTables
from revsense.streaming import dashboard
from tests.compare import same_rows


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class Arrivals:
    """A landing folder that predictions reach in parts, and the stream that counts them."""

    def __init__(self, spark, folder):
        self.spark, self.run = spark, work_dir(spark, "t-dashboard")
        self.history = read_table(spark, folder, "prediction_store")

    def land(self, part, parts=3):
        self.history.filter(F.abs(F.hash("record_id")) % parts == part).write.mode("append").parquet(f"{self.run}/landing")

    def count(self):
        stream = self.spark.readStream.schema(PREDICTION_RECORD).parquet(f"{self.run}/landing")
        dashboard.count_predictions_stream(stream, f"{self.run}/counts", f"{self.run}/ck", available_now=True).awaitTermination()

    def check(self):
        landed = self.spark.read.schema(PREDICTION_RECORD).parquet(f"{self.run}/landing")
        keywords = dashboard.read_counts(self.spark, f"{self.run}/counts", "keywords")
        assert rows_of(keywords) == rows_of(rollups.daily_keyword_counts(landed).select(keywords.columns))
        activity = dashboard.read_counts(self.spark, f"{self.run}/counts", "activity")
        assert rows_of(rollups.sentiment_by_source(activity)) == rows_of(reports.sentiment_by_source(landed))


@pytest.mark.parametrize("merge_every", [1, 50])
def test_counts_add_up_over_batches(spark, sf01, monkeypatch, merge_every):
    monkeypatch.setattr(dashboard, "MERGE_EVERY", merge_every)
    arrivals = Arrivals(spark, sf01)
    for part in range(3):
        arrivals.land(part)
        arrivals.count()
        arrivals.check()


def forget_last_commit(checkpoint, batch):
    for name in (str(batch), f".{batch}.crc"):
        path = os.path.join(checkpoint.removeprefix("file:"), "commits", name)
        if os.path.exists(path):
            os.remove(path)


def test_replayed_batches_count_once(spark, sf01, monkeypatch):
    arrivals = Arrivals(spark, sf01)
    arrivals.land(0)
    arrivals.count()
    # The driver dies after the counts were published, but before the batch was marked done.
    forget_last_commit(f"{arrivals.run}/ck", 0)
    arrivals.count()
    arrivals.check()
    # It dies between writing the counts and publishing them.
    arrivals.land(1)
    with monkeypatch.context() as m:
        m.setattr(dashboard, "switch_pointer", lambda *_: 1 / 0)
        with pytest.raises(StreamingQueryException):
            arrivals.count()
    assert dashboard.read_counts(spark, f"{arrivals.run}/counts", "activity").agg(F.sum("n")).first()[0] < \
        spark.read.parquet(f"{arrivals.run}/landing").count()
    arrivals.count()
    arrivals.check()


@pytest.mark.parametrize("filters", [{}, {"days": 7, "sentiment": "negative", "interval": "week"}])
def test_every_refresh_equals_the_history_reports(spark, sf01, filters):
    history, run = read_table(spark, sf01, "prediction_store"), work_dir(spark, "t-refresh")
    streams._count_history(spark, sf01, run)
    days, sentiment = filters.get("days"), filters.get("sentiment")
    # No predictions arrive between the ticks, but the windows move on.
    for instant in ("2024-12-20T10:30:00Z", "2024-12-28T00:00:00Z"):
        got = streams._refresh_at(spark, sf01, run, instant, **filters)
        want = {
            "sentiment_counts": reports.sentiment_counts(history, days, instant),
            "sentiment_over_time": reports.sentiment_over_time(history, days or 30, filters.get("interval", "day"), instant),
            "recent_reviews": reports.recent_reviews(history, sentiment, 10),
            "top_keywords": reports.top_keywords(history, sentiment, days, instant, 10),
            "sentiment_by_source": reports.sentiment_by_source(history),
        }
        for name, expected in want.items():
            assert rows_of(got[name].select(*expected.columns)) == rows_of(expected), name
        assert got["overview_stats"].first().total == history.count()
        tick, = VersionedTables(spark, f"{run}/reports").read("refresh")
        assert tick.filter(F.col("refreshed_at") == as_instant(instant)).count() == 1


def test_the_clock_refreshes_without_predictions(spark, sf01):
    run = work_dir(spark, "t-clock")
    streams._count_history(spark, sf01, run)
    query = dashboard.refresh_reports_stream(dashboard.clock(spark), lambda: read_table(spark, sf01, "prediction_store"),
                                             f"{run}/counts", f"{run}/reports", f"{run}/ck", every="1 second", days=30)
    seen, waited = set(), threading.Event()
    try:
        for _ in range(240):
            if query.exception():
                raise query.exception()
            try:
                seen.add(VersionedTables(spark, f"{run}/reports").read("refresh")[0].first()[0])
            except FileNotFoundError:
                pass
            if len(seen) > 1:
                break
            waited.wait(0.5)
    finally:
        query.stop()
    assert len(seen) > 1


def test_readers_see_whole_versions(spark):
    tables = VersionedTables(spark, work_dir(spark, "t-versions"), keep=2)
    with pytest.raises(FileNotFoundError):
        tables.read("a")
    first = tables.publish({"a": spark.range(1), "b": spark.range(1)})
    held = tables.read("a", "b")
    broken = spark.range(1).select(F.raise_error(F.lit("no")).alias("id"))
    with pytest.raises(Exception, match="no"):
        tables.publish({"a": spark.range(2), "b": broken})
    assert [t.count() for t in tables.read("a", "b")] == [1, 1]
    tables.publish({"a": spark.range(2), "b": spark.range(2)})
    assert [t.count() for t in held] == [1, 1]
    assert [t.count() for t in VersionedTables(spark, tables.folder).read("a", "b")] == [2, 2]
    tables.publish({"a": spark.range(3), "b": spark.range(3)})
    assert not os.path.exists(first.removeprefix("file:")) and tables.read("a")[0].count() == 3


def test_daily_keyword_counts_match_sql(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        same_rows(streams.streaming_daily_keyword_counts(spark, folder), folder, streams.STREAMING_DAILY_KEYWORD_COUNTS_SQL)


def test_timed_refreshes_keep_their_laws(spark, sf01):
    rows = streams.timed_dashboard_refresh(spark, sf01).collect()
    days = sorted({r.refreshed_at for r in rows})
    assert len(days) == 2
    first, second = ({tuple(r[1:4]): r.value for r in rows if r.refreshed_at == day} for day in days)
    whole = ("sentiment_by_source", "overview_stats", "recent_reviews")
    assert {k: v for k, v in first.items() if k[0] in whole} == {k: v for k, v in second.items() if k[0] in whole}
    windowed = [k for k in second if k[0] in ("sentiment_counts", "sentiment_over_time")]
    assert windowed and all(second[k] <= first[k] for k in windowed)
    assert len(first) + len(second) == len(rows)
