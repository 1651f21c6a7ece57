import math
import random
from collections import Counter

from pyspark.sql import functions as F

from revsense.operators import ordering, prepare, sampling
from revsense.operators.ordering import hash_bucket, hash_cuts, is_before, seeded_hash
from revsense.schemas import REVIEW_RECORD
from revsense.session import materialize, work_dir


def reviews(spark, n=500, seed=7, copies=True):
    """Made-up reviews with skewed ratings, odd ratings, nulls and repeated rows."""
    rng = random.Random(seed)
    ratings = [5.0] * 50 + [4.0] * 20 + [1.0] * 10 + [3.0] * 8 + [2.0] * 5 + [2.5, 0.0, 10.0, 4.5]
    rows = []
    for i in range(n):
        rating = rng.choice(ratings + [None, float("nan")])
        text = rng.choice(["good stuff", "", "   ", None, "bad!"])
        row = (i, f"A{i % 7}", "B0HOT" if i % 3 == 0 else f"B{i}", None, None, text, rating,
               rng.choice(["great", None, ""]), 1700000000 + i, None, "web", None)
        rows.append(row)
        if copies and i % 9 == 0:
            rows.append(row)
    return spark.createDataFrame(rows, REVIEW_RECORD)


def test_cuts_match_brute_force_ranks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 1)
    rng = random.Random(1)
    # One hot group holds most rows.
    data = [(i, "hot" if rng.random() < 0.6 else rng.choice("abc")) for i in range(3000)] + [(5000, "single")]
    keys = materialize(spark.createDataFrame(data, "k long, g string").withColumn("_h", seeded_hash(1, "t", "k")),
                       work_dir(spark, "t-cuts"))
    cuts = hash_cuts(keys, "g", "k", {"none": lambda n: n * 0, "some": lambda n: F.floor(n * 0.37), "all": lambda n: n})
    got = keys.join(cuts, "g").select("g", "k", "_h", "n", *[is_before(F.col("_h"), "k", c).alias(c) for c in ("none", "some", "all")])
    by_group = {}
    for r in got.collect():
        by_group.setdefault(r.g, []).append(r)
    assert by_group.keys() == {"hot", "a", "b", "c", "single"}
    for rows in by_group.values():
        for rank, r in enumerate(sorted(rows, key=lambda r: (r["_h"] % (1 << 64), r.k)), start=1):
            assert (r.n, r.none, r.some, r["all"]) == (len(rows), False, rank <= math.floor(len(rows) * 0.37), True)


def test_stratified_split_is_exact_and_repeatable(spark):
    df = reviews(spark)
    split = prepare.stratified_split(df, seed=42)
    assert split.groupBy("review_id").count().filter("count > 1").count() == 0
    complete = df.filter(prepare.is_complete()).dropDuplicates(["review_id"])
    assert split.count() == complete.count()
    sizes = {r.overall: r["count"] for r in complete.groupBy("overall").count().collect()}
    got = Counter((r.overall, r.split) for r in split.collect())
    for rating, n in sizes.items():
        assert got[(rating, "train")] == math.floor(0.8 * n + 1e-9)
        assert got[(rating, "validation")] == math.floor(0.9 * n + 1e-9) - math.floor(0.8 * n + 1e-9)
        assert got[(rating, "test")] == n - math.floor(0.9 * n + 1e-9)
    again = prepare.stratified_split(df.repartition(13), seed=42)
    assert {(r.review_id, r.split) for r in split.collect()} == {(r.review_id, r.split) for r in again.collect()}
    other = prepare.stratified_split(df, seed=7)
    assert {(r.review_id, r.split) for r in split.collect()} != {(r.review_id, r.split) for r in other.collect()}


def test_clean_and_label_only_touches_train_and_validation(spark):
    out = prepare.prepare_splits(reviews(spark)).collect()
    for r in out:
        if r.split == "test":
            assert r.label is None
        else:
            assert r.label in (0, 1, 2)
            assert r.reviewText == r.reviewText.lower()


def labelled(spark, counts):
    rows = [(k * 1000 + i, label) for k, (label, n) in enumerate(counts.items()) for i in range(n)]
    return spark.createDataFrame(rows, "review_id long, label int")


def test_oversample_small_class(spark):
    out = sampling.oversample_class(labelled(spark, {0: 4}), label=0, target=10).collect()
    per = Counter(r.review_id for r in out)
    assert len(out) == 10 and max(per.values()) <= 3 and len(per) == 4


def test_oversample_shrinks_a_large_class_and_ignores_empty(spark):
    out = sampling.oversample_class(labelled(spark, {0: 20}), label=0, target=10).collect()
    assert len(out) == 10 and len({r.review_id for r in out}) == 10
    assert sampling.oversample_class(labelled(spark, {2: 5}), label=0, target=10).count() == 0


def test_downsample(spark):
    assert sampling.downsample_class(labelled(spark, {2: 4}), 2, 10).count() == 4
    out = sampling.downsample_class(labelled(spark, {2: 40}), 2, 10).collect()
    assert len(out) == 10 and len({r.review_id for r in out}) == 10


def test_balance_classes_and_repeatability(spark):
    df = labelled(spark, {0: 7, 1: 3, 2: 50})
    out = sampling.balance_classes(df, target=20, seed=42)
    assert Counter(r.label for r in out.collect()) == {0: 20, 1: 20, 2: 20}
    again = sampling.balance_classes(df.repartition(5), target=20, seed=42)
    assert sorted((r.review_id, r.copy) for r in out.collect()) == \
        sorted((r.review_id, r.copy) for r in again.collect())


def test_shuffle_rows_is_a_repeatable_permutation(spark):
    df = reviews(spark).select("review_id")
    out = sampling.shuffle_rows(df, seed=42).collect()
    assert sorted(r.position for r in out) == list(range(1, df.count() + 1))
    assert Counter(r.review_id for r in out) == Counter(r.review_id for r in df.collect())
    again = sampling.shuffle_rows(df.repartition(11), seed=42).collect()
    assert sorted((r.position, r.review_id) for r in out) == sorted((r.position, r.review_id) for r in again)


def test_random_split_is_per_key(spark):
    df = spark.range(20000).withColumnRenamed("id", "review_id")
    out = {r.review_id: r.split for r in sampling.random_split(df).collect()}
    share = sum(s == "train" for s in out.values()) / len(out)
    assert abs(share - 0.9) <= 4 * math.sqrt(0.09 / len(out))
    part = {r.review_id: r.split for r in sampling.random_split(df.filter("review_id < 500")).collect()}
    assert all(out[k] == v for k, v in part.items())


def test_seeded_hash_buckets_follow_hash_order(spark):
    df = spark.range(5000).select(seeded_hash(1, "t", "id").alias("h"))
    rows = df.select("h", hash_bucket(F.col("h"), 4).alias("b")).collect()
    unsigned = sorted(rows, key=lambda r: r.h % (1 << 64))
    buckets = [r.b for r in unsigned]
    assert buckets == sorted(buckets)


def test_range_positions_with_a_hot_value(spark):
    from revsense.operators.ordering import range_positions
    rng = random.Random(3)
    # A third of the rows share one timestamp; record ids break the ties.
    data = [(f"r{i:05d}", 1000 if i % 3 == 0 else rng.randrange(5000)) for i in range(3000)]
    df = spark.createDataFrame(data, "record_id string, ts long").repartition(5)
    out = range_positions(df, [F.desc("ts"), F.asc("record_id")], partitions=7).collect()
    want = sorted(data, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.record_id) for r in out) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_shuffle_rows_with_a_hot_copy_group(spark):
    # One review copied into a third of the rows.
    rows = [(7,)] * 1000 + [(i,) for i in range(2000)]
    df = spark.createDataFrame(rows, "review_id long")
    out = sampling.shuffle_rows(df).collect()
    assert sorted(r.position for r in out) == list(range(1, 3001))
    assert Counter(r.review_id for r in out) == Counter(r[0] for r in rows)


def test_range_positions_hold_when_shuffles_are_not_shared(spark):
    from revsense.operators.ordering import range_positions
    df = spark.range(20_000).select("id", F.hash("id").alias("h"), F.repeat(F.lit("x"), 50).alias("wide"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = range_positions(df, ["h", "id"]).select("position").distinct().agg(F.count("*"), F.max("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (20_000, 20_000)
