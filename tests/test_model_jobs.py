import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revsense.functions.text import stored_model_text
from revsense.operators import evaluation, messages, models, prepare
from revsense.plans import preparation, streams, training
from revsense.schemas import BROKER_RECORD, PREDICTION_RECORD
from revsense.session import work_dir
from revsense.sources.history import read_current_history
from revsense.sources.tables import read_table
from revsense.streaming import jobs
from tests.test_messages import strict_reason


def test_export_lines_become_exact_splits(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        out = work_dir(spark, "t-export")
        rows = preparation.prepare_json_export(spark, folder, out_dir=out).collect()
        first = {}
        for r in sorted(read_table(spark, folder, "raw_messages").collect(), key=lambda r: (r.partition, r.offset)):
            first.setdefault(r.value and bytes(r.value), (r.partition, r.offset))
        want = {}
        for value, place in first.items():
            if strict_reason(value) is None:
                fields = json.loads(value)
                rating, text = fields.get("overall"), fields.get("reviewText")
                rating = float(rating) if isinstance(rating, (int, float, str)) and not isinstance(rating, bool) else None
                if rating is not None and isinstance(text, str):
                    want[place] = rating
        assert {(r.partition, r.offset): r.overall for r in rows} == want and len(rows) == len(want)
        sizes, split = Counter(want.values()), Counter((r.overall, r.split) for r in rows)
        for rating, n in sizes.items():
            assert split[rating, "train"] == 8 * n // 10
            assert split[rating, "train"] + split[rating, "validation"] == 9 * n // 10
        assert all((r.label is None) == (r.split == "test") for r in rows)
        rejected = spark.read.parquet(f"{out}/rejected").collect()
        assert {(r.partition, r.offset): r.reason for r in rejected} == \
            {place: strict_reason(v) for v, place in first.items() if strict_reason(v)}


def test_ratings_given_as_text_count(spark):
    # Lines made up for this test.
    ratings = {'"5.0"': 5.0, "4": 4.0, '"x"': None, '"NaN"': None, "true": None, '"3d"': None, '" 2"': None, "null": None}
    rows = [(0, i, None, None, bytearray(f'{{"overall": {r}}}'.encode())) for i, r in enumerate(ratings)]
    from revsense.functions.messages import number_or_text
    df = messages.judged(spark.createDataFrame(rows, BROKER_RECORD), lambda parsed: [number_or_text(parsed, "overall").alias("n")])
    assert [r.n for r in df.orderBy("offset").collect()] == list(ratings.values())


def test_published_scores_hold_the_whole_row(spark, sf01):
    rows = streams.publish_scored_messages(spark, sf01)
    values = {(r.partition, r.offset): json.loads(r.value) for r in rows.collect()}
    accepted, _ = messages.enrich(read_table(spark, sf01, "raw_messages"))
    decoded = {(r.partition, r.offset): r for r in accepted.collect()}
    assert values.keys() == decoded.keys() and rows.count() == len(values)
    size = len(training.train_sentiment_model(spark, sf01).model.stages[2].vocabulary)
    for place, value in values.items():
        for name in ("reviewerID", "asin", "reviewerName", "reviewText", "overall", "summary", "unixReviewTime", "reviewTime"):
            assert value.get(name) == decoded[place][name]
        assert value["text"] == decoded[place].text_prepared and "label" not in value
        shares, label = value["probability"]["values"], int(value["prediction"])
        assert abs(sum(shares) - 1) < 1e-9 and max(shares) == shares[label]
        assert max(value["rawPrediction"]["values"]) == value["rawPrediction"]["values"][label]
        for vector in (value["rawFeatures"], value["features"]):
            assert vector["type"] == 0 and vector["size"] == size and len(vector["indices"]) == len(vector["values"])
        assert sum(value["rawFeatures"]["values"]) <= len(value["filtered"]) <= len(value["words"])
    # Stored from the topic, the messages give the records of the single job.
    topic = rows.select("partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value"))
    stored, _ = messages.prediction_records(topic)
    columns = [c for c in jobs.RECORD_COLUMNS if c != "timestamp"]
    direct = streams.end_to_end_review_scoring(spark, sf01)
    assert sorted(map(repr, stored.select(*columns).collect())) == sorted(map(repr, direct.select(*columns).collect()))


def test_history_is_rescored_whole(spark, sf01):
    store = work_dir(spark, "t-rescore")
    got = streams.rescore_prediction_history(spark, sf01, store)
    history = read_table(spark, sf01, "prediction_store")
    model = training.train_sentiment_model(spark, sf01).model
    want = models.predict(model, history.select("record_id", F.col("sentiment").alias("old"), stored_model_text("text").alias("text")))
    names = ["negative", "neutral", "positive"]
    assert {r.record_id: (r.old_sentiment, r.new_sentiment, r.changed) for r in got.collect()} == \
        {r.record_id: (r.old, names[r.prediction], r.old != names[r.prediction]) for r in want.collect()}
    kept = [c for c in history.columns if c != "sentiment"]
    new = read_current_history(spark, store)
    assert new.select(*kept).exceptAll(history.select(*kept)).count() == 0 and new.count() == history.count()
    assert spark.createDataFrame([(None,), (" 12 ",), ("A.b",)], "t string").select(stored_model_text("t")).collect() == \
        [("empty_review",), ("empty_review",), ("a b",)]


def test_interrupted_rescoring_goes_on(spark, sf01, monkeypatch):
    run = work_dir(spark, "t-rescore-stop")
    history = read_table(spark, sf01, "prediction_store")
    model = training.train_sentiment_model(spark, sf01).model

    def rescore():
        stream = spark.readStream.schema(PREDICTION_RECORD).option("maxFilesPerTrigger", 1).parquet(f"{run}/history")
        jobs.rescore_history(stream, model, f"{run}/store", "new")

    history.filter("record_id < '7'").write.parquet(f"{run}/history")
    with monkeypatch.context() as m:
        m.setattr(jobs, "switch_pointer", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rescore()
    with pytest.raises(FileNotFoundError):
        read_current_history(spark, f"{run}/store")
    history.filter("record_id >= '7'").write.mode("append").parquet(f"{run}/history")
    rescore()
    ids = read_current_history(spark, f"{run}/store").select("record_id")
    assert ids.count() == history.count() == ids.distinct().count()


def test_the_best_model_is_measured_and_saved(spark, sf01):
    store = work_dir(spark, "t-store")
    rows = {r.model: r for r in training.select_sentiment_model(spark, sf01, store=store).collect()}
    assert set(rows) == {"logistic_regression", "naive_bayes", "random_forest"}
    for name, row in rows.items():
        scored = getattr(training, f"train_{name}")(spark, sf01).collect()
        assert row.validation_reviews == len(scored)
        assert math.isclose(row.accuracy, sum(r.label == r.prediction for r in scored) / len(scored))
    best, = [r for r in rows.values() if r.selected]
    assert best.macro_f1 == max(r.macro_f1 for r in rows.values())
    assert all((r.test_accuracy is None) == (not r.selected) for r in rows.values())
    split = prepare.stratified_split(read_table(spark, sf01, "review_records"))
    test = prepare.review_model_text(split.filter("split = 'test'")).withColumn("label", prepare.rating_to_label("overall"))
    scored = models.predict(models.load_current(store), test.select("review_id", "label", "text"))
    summary = evaluation.compare_models(evaluation.as_holdout(scored, "x")).first()
    assert (best.test_reviews, best.test_accuracy) == (test.count(), summary.accuracy)
