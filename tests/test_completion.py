import math
from collections import Counter

from pyspark.sql import functions as F

from revsense.operators import prepare, reports, sampling
from revsense.plans import history, preparation
from revsense.schemas import REVIEW_CHANGE, REVIEW_RECORD
from revsense.session import work_dir
from revsense.sources.history import read_current_history
from revsense.sources.tables import read_table

NAMES = ("negative", "neutral", "positive")


def complete(row):
    return row.reviewText is not None and row.overall is not None and not math.isnan(row.overall)


def test_changes_never_move_a_placed_review(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        got = {r.review_id: r for r in preparation.extend_review_splits(spark, folder).collect()}
        before = {r.review_id: r.split for r in preparation.prepare_review_splits(spark, folder).select("review_id", "split").collect()}
        now = {r.review_id: r for r in read_table(spark, folder, "review_records").collect()}
        for r in sorted(read_table(spark, folder, "review_changes").collect(), key=lambda r: r.revision):
            now[r.review_id] = r
        now = {k: r for k, r in now.items() if complete(r) and not ("deleted" in r and r.deleted)}
        assert got.keys() == now.keys()
        assert all(r.split == before[k] for k, r in got.items() if k in before)
        assert all(r.is_new == (k not in before) and r.overall == now[k].overall for k, r in got.items())
        assert all(r.reviewText == now[k].reviewText and r.label is None for k, r in got.items() if r.split == "test")
        new = Counter(r.overall for r in got.values() if r.is_new)
        split = Counter((r.overall, r.split) for r in got.values() if r.is_new)
        for rating, n in new.items():
            assert split[rating, "train"] == 8 * n // 10
            assert split[rating, "train"] + split[rating, "validation"] == 9 * n // 10


def test_without_changes_the_splits_stay(spark, sf01):
    reviews = read_table(spark, sf01, "review_records")
    same = prepare.extend_splits(reviews, spark.createDataFrame([], REVIEW_CHANGE))
    want = prepare.prepare_splits(reviews)
    assert same.filter("is_new").count() == 0
    assert sorted(map(repr, same.drop("is_new").collect())) == sorted(map(repr, want.collect()))
    none = spark.createDataFrame([], REVIEW_RECORD)
    assert prepare.extend_splits(none, spark.createDataFrame([], REVIEW_CHANGE)).count() == 0


def test_logged_predictions_get_all_fields(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        store = work_dir(spark, "t-completed")
        got = history.complete_prediction_history(spark, folder, store).collect()
        reviews = {r.review_id: r for r in read_table(spark, folder, "review_records").collect()}
        texts = {r[0]: r[-1] for r in preparation.compose_review_text(spark, folder).collect()}
        words = dict(preparation.remove_stop_words(spark, folder).collect())
        log = read_table(spark, folder, "review_predictions")
        assert Counter(map(tuple, log.collect())) == Counter((r.prediction_id, r.review_id, r.sentiment, r.timestamp) for r in got)
        for r in got:
            review = reviews.get(r.review_id)
            score = None if review is None or review.overall is None or math.isnan(review.overall) else review.overall
            assert (r.score, r.text, r.filtered_words) == (score, texts.get(r.review_id), words.get(r.review_id, []))
            assert (r.reviewID, r.asin, r.reviewerName, r.source) == \
                ((review.reviewerID, review.asin, review.reviewerName, review.source) if review else (None,) * 4)
        # The dashboard's reports read the same store.
        counts = dict(reports.sentiment_counts(read_current_history(spark, store)).select("sentiment", "count").collect())
        assert counts == Counter(r.sentiment for r in got)


def test_a_second_backfill_adds_nothing(spark, sf01):
    log = work_dir(spark, "t-backfill")
    added = history.backfill_missing_predictions(spark, sf01, log).collect()
    served = {r.review_id for r in read_table(spark, sf01, "review_predictions").collect() if r.sentiment in NAMES}
    reviews = {r.review_id: r.asin for r in read_table(spark, sf01, "review_records").collect()}
    assert {r.review_id: r.asin for r in added} == {k: v for k, v in reviews.items() if k not in served}
    assert len({r.review_id for r in added}) == len(added) > 0 and {r.sentiment for r in added} <= set(NAMES)
    assert history.backfill_missing_predictions(spark, sf01, log).count() == 0


def test_folds_are_equal_and_keep_copies_together(spark):
    rows = spark.range(103).unionByName(spark.range(10)).withColumnRenamed("id", "review_id")
    got = sampling.equal_folds(rows, 5).collect()
    folds = {r.review_id: r.fold for r in got}
    assert len(got) == 113 and all(folds[r.review_id] == r.fold for r in got)
    assert sorted(Counter(folds.values()).items()) == [(1, 20), (2, 21), (3, 20), (4, 21), (5, 21)]
    again = sampling.equal_folds(rows.repartition(7), 5).collect()
    assert {r.review_id: r.fold for r in again} == folds
    assert len(set(r.fold for r in sampling.equal_folds(spark.range(3).select(F.col("id").alias("review_id")), 5).collect())) == 3
