import json
import os

from pyspark.sql import functions as F

from revsense.operators import prepare
from revsense.plans import preparation
from revsense.schemas import REVIEW_RECORD
from revsense.session import work_dir
from revsense.sources.tables import read_reviews_json, read_splits, read_table, write_splits


def test_read_reviews_json_with_declared_schema(spark, tmp_path):
    # Made-up export lines: a good record, an integer rating, an unknown field and a broken line.
    lines = [
        {"review_id": 1, "reviewerID": "A1", "asin": "B1", "reviewText": "Très bien", "overall": 5.0},
        {"review_id": 2, "reviewerID": "A2", "asin": "B2", "overall": 4, "extra": [1, 2]},
    ]
    path = tmp_path / "reviews.json"
    path.write_text("\n".join(json.dumps(x, ensure_ascii=False) for x in lines) + "\n{broken\n",
                    encoding="utf-8")
    rows = read_reviews_json(spark, str(path)).collect()
    assert len(rows) == 3
    by_id = {r.review_id: r for r in rows}
    assert by_id[1].reviewText == "Très bien" and by_id[2].overall == 4.0
    assert sum(1 for r in rows if r.review_id is None) == 1


def test_written_splits_keep_nulls_and_text(spark, sf01):
    reviews = read_table(spark, sf01, "review_records")
    prepared = prepare.prepare_splits(reviews)
    out = work_dir(spark, "t-splits")
    write_splits(prepared, out)
    listed = sorted(n for n in os.listdir(out.removeprefix("file:")) if not n.startswith("."))
    assert listed == ["_SUCCESS", "split=test", "split=train", "split=validation"]
    back = read_splits(spark, out, preparation.PREPARED_SCHEMA).select(*prepared.columns)
    assert back.count() == prepared.count()
    assert back.exceptAll(prepared).count() == 0 and prepared.exceptAll(back).count() == 0
    sample = [json.loads(line) for line in open(next(
        os.path.join(dp, f) for dp, _, fs in os.walk(out.removeprefix("file:")) for f in fs
        if f.endswith(".json") and "split=test" in dp), encoding="utf-8")]
    assert all(set(REVIEW_RECORD.fieldNames()) - {"review_id"} <= set(row) for row in sample)


def test_prepare_review_splits_job_matches_direct_split(spark, sf01):
    job = preparation.prepare_review_splits(spark, sf01)
    direct = prepare.prepare_splits(read_table(spark, sf01, "review_records")).select(*job.columns)
    assert job.exceptAll(direct).count() == 0 and direct.exceptAll(job).count() == 0
    assert job.filter(F.col("split") == "test").filter(F.col("label").isNotNull()).count() == 0


def test_publish_lines_skips_invalid_lines(spark, tmp_path):
    from revsense.operators import messages
    from revsense.sources.messages import publish_lines
    # Made-up review lines: two good objects, a blank line, junk and a non-object.
    lines = ['{"reviewerID": "A1", "asin": "B1", "overall": 5.0, "extra": {"k": 1}}', "",
             "{bad", '[1, 2]', '{"reviewerID": "A2", "reviewText": "Très bien"}']
    src = tmp_path / "reviews.json"
    src.write_text("\n".join(lines) + "\n", encoding="utf-8")
    out = work_dir(spark, "t-publish")
    publish_lines(spark, str(src), f"{out}/topic", f"{out}/quarantine")
    topic = spark.read.parquet(f"{out}/topic")
    values = sorted(r.value.decode("utf-8") for r in topic.collect())
    assert values == sorted([lines[0], lines[4]])
    assert topic.select("partition", "offset").distinct().count() == 2
    assert sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()) == \
        ["blank", "not_json", "not_object"]
    decoded = messages.decode(topic).collect()
    assert sorted(r.reviewerID for r in decoded) == ["A1", "A2"]


def test_repeated_publishes_share_no_position(spark):
    from revsense.sources.messages import publish
    topic = f"{work_dir(spark, 't-publish')}/topic"
    for n in (7, 3, 5):
        publish(spark.range(n).repartition(2).selectExpr("cast(id AS string) AS value"), topic)
    stored = spark.read.parquet(topic)
    assert stored.count() == stored.select("partition", "offset").distinct().count() == 15
    last = stored.groupBy("partition").agg((F.max("offset") + 1).alias("next"), F.count("*").alias("n"))
    assert all(r.next == r.n for r in last.collect())


def test_stamp_ingestion(spark, sf01):
    import datetime as dt
    fixed = dt.datetime(2024, 12, 31, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    rows = preparation.stamp_ingestion(spark, sf01, now=fixed).collect()
    assert len(rows) == read_table(spark, sf01, "review_records").count()
    assert {r.ingest_date for r in rows} == {dt.date(2025, 1, 1)}
    assert len({r.ingest_time for r in rows}) == 1
    live = preparation.stamp_ingestion(spark, sf01).select("ingest_time").distinct().count()
    assert live == 1


def test_infer_review_schema_reads_the_training_set(spark, sf01):
    inferred = preparation.infer_review_schema(spark, sf01)
    assert {"review_id", "reviewText", "overall", "label", "helpful"} <= set(inferred.columns)
    assert inferred.count() == preparation.train_label_counts(spark, sf01).agg(F.sum("count")).first()[0]
    assert dict(inferred.dtypes)["overall"] == "double"
