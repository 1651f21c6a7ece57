"""Preparing the review dump for training.

Drop incomplete reviews, split each star-rating stratum exactly 80/10/10 in a
seeded random order, clean the text of the train and validation sets and add
the three-class label. Rows repeating a ``review_id`` are copies of one
review and count once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsense.functions.labels import is_rated, rating_to_label
from revsense.functions.text import clean_text, model_text
from revsense.operators.ordering import hash_cuts, is_before, seeded_hash
from revsense.session import materialize, work_dir

# More than any offset of a message or line.
PLACES = Decimal(1 << 63)
SPLITS = ("train", "validation", "test")
TEXT_COLUMNS = ("reviewText", "summary", "reviewerName")


def is_complete() -> Column:
    """A review with a body (possibly empty) and a real rating."""
    return F.col("reviewText").isNotNull() & is_rated("overall")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows whose reviewText is not null and overall is neither null nor
    NaN. Empty text and out-of-range ratings stay; repeated rows stay."""
    return df.filter(is_complete())


def distinct_reviews(df: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review; repeated rows of a key are identical copies.

    A hash aggregate over the whole row drops copies map-side before its
    shuffle, so even a review copied into a third of all rows leaves each
    task as one row; no sort is involved. Project the needed columns first so
    the shuffle moves only those.
    """
    return df.distinct()


def eligible_reviews(df: DataFrame) -> DataFrame:
    """Distinct complete reviews with their label."""
    return distinct_reviews(drop_incomplete(df)).withColumn("label", rating_to_label("overall"))


def stratified_split(df: DataFrame, seed: int = 42, stratum: str = "overall",
                     key: str = "review_id") -> DataFrame:
    """Split complete distinct reviews 80/10/10 within each rating stratum.

    Of a stratum's n reviews exactly floor(0.8 n) are train and
    floor(0.9 n) - floor(0.8 n) validation. Which reviews go where follows a
    seeded hash of the key, so it is repeatable and independent of
    partitioning. The two cuts of each stratum are found from the keys alone;
    whole reviews are shuffled once, to drop copies.
    """
    complete = drop_incomplete(df)
    h = seeded_hash(seed, "split", key)
    keys = materialize(complete.select(stratum, key).distinct().withColumn("_h", h), work_dir(df.sparkSession, "split-keys"))
    cuts = hash_cuts(keys, stratum, key, {"_train": lambda n: F.floor(n * 8 / 10), "_validation": lambda n: F.floor(n * 9 / 10)})
    split = (F.when(is_before(h, key, "_train"), "train").when(is_before(h, key, "_validation"), "validation")
             .otherwise("test"))
    return distinct_reviews(complete).join(cuts.drop("n"), stratum).withColumn("split", split) \
        .select(*df.columns, "split")


def clean_and_label(df: DataFrame) -> DataFrame:
    """Train and validation rows: clean the three text columns and add the
    label. Test rows: unchanged, label null."""
    labelled = F.col("split").isin("train", "validation")
    return df.withColumns({
        **{c: F.when(labelled, clean_text(c)).otherwise(F.col(c)) for c in TEXT_COLUMNS},
        "label": F.when(labelled, rating_to_label("overall")).cast("int"),
    })


def prepare_splits(reviews: DataFrame, seed: int = 42) -> DataFrame:
    """Split, clean and label: one row per complete review with its split."""
    columns = ["review_id", "split", *[c for c in reviews.columns if c != "review_id"], "label"]
    return clean_and_label(stratified_split(reviews, seed)).select(*columns)


def current_reviews(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Every review as its last change left it, once each; deleted reviews are gone.

    ``changes`` has the columns of ``reviews`` plus ``revision`` and
    ``deleted``. Only ids and revisions are aggregated to find the last change,
    so a review that changes all the time costs one narrow row per task.
    """
    last = changes.groupBy("review_id").agg(F.max("revision").alias("revision"))
    changed = changes.join(last, ["review_id", "revision"]).filter(~F.coalesce("deleted", F.lit(False)))
    unchanged = reviews.join(last, "review_id", "left_anti")
    return distinct_reviews(unchanged.unionByName(changed.select(*reviews.columns)))


def extend_splits(reviews: DataFrame, changes: DataFrame, seed: int = 42) -> DataFrame:
    """The splits of ``reviews`` after ``changes``: placed reviews stay, new ones are dealt out.

    A review that :func:`prepare_splits` places keeps its split, whatever its
    rating is now. All others, also those that a change completes, are split
    80/10/10 within each rating among themselves. ``is_new`` tells them apart.
    Both splits are found from ids and ratings alone.
    """
    now = materialize(drop_incomplete(current_reviews(reviews, changes)), work_dir(reviews.sparkSession, "current-reviews"))

    def placed(df: DataFrame, is_new: bool) -> DataFrame:
        has_body = F.when(F.col("reviewText").isNotNull(), "").alias("reviewText")
        return stratified_split(df.select("review_id", "overall", has_body), seed) \
            .select("review_id", "split", F.lit(is_new).alias("is_new"))

    before = materialize(placed(reviews, False), work_dir(reviews.sparkSession, "placed-reviews"))
    new = placed(now.join(before, "review_id", "left_anti"), True)
    columns = ["review_id", "split", "is_new", *[c for c in reviews.columns if c != "review_id"], "label"]
    return clean_and_label(now.join(before.unionByName(new), "review_id")).select(*columns)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per different line of an export, with the lowest (partition, offset) it occurs at.

    Lines are equal if their bytes are. The position is one decimal number
    while lines are compared, so that copies combine in a hash aggregate
    before the shuffle.
    """
    place = F.col("partition").cast("decimal(10,0)") * F.lit(PLACES) + F.col("offset")
    return (lines.groupBy("value").agg(F.min(place).alias("_place"))
            .select(F.expr(f"CAST(_place div {PLACES} AS INT)").alias("partition"),
                    (F.col("_place") % F.lit(PLACES)).cast("long").alias("offset"), "value"))


def stratum_sizes(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Per rating stratum: copies read, distinct reviews, and whether complete.

    Each review is reduced to one row by a shuffle of three narrow columns.
    """
    per_review = (df.select(key, "overall", F.col("reviewText").isNotNull().alias("_has_text"))
                  .groupBy(key)
                  .agg(F.count(F.lit(1)).alias("_copies"), F.first("overall").alias("overall"),
                       F.first("_has_text").alias("_has_text")))
    complete = F.col("_has_text") & is_rated("overall")
    return (per_review
            .groupBy(F.when(complete, F.col("overall")).alias("stratum"), complete.alias("complete"))
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("n")))


def stage_row_counts(df: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """One row: rows read, distinct reviews, complete reviews and split sizes.

    ``sizes`` may pass precomputed :func:`stratum_sizes` of ``df``.
    """
    s = sizes if sizes is not None else stratum_sizes(df)
    n = F.col("n")
    kept = F.when(F.col("complete"), n).otherwise(F.lit(0))
    train = F.floor(n * 8 / 10)
    validation = F.floor(n * 9 / 10) - train
    return s.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
        F.coalesce(F.sum(kept), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("complete"), train)), F.lit(0)).cast("long").alias("train"),
        F.coalesce(F.sum(F.when(F.col("complete"), validation)), F.lit(0)).cast("long")
        .alias("validation"),
        F.coalesce(F.sum(F.when(F.col("complete"), n - F.floor(n * 9 / 10))), F.lit(0)).cast("long")
        .alias("test"),
    )


def train_label_counts(df: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Training reviews per label 0, 1, 2 after the split; 0 for an absent label.

    Split sizes follow from stratum sizes alone, so no row is ranked.
    ``sizes`` may pass precomputed :func:`stratum_sizes` of ``df``.
    """
    s = (sizes if sizes is not None else stratum_sizes(df)).filter("complete")
    label = rating_to_label("stratum")
    train = F.floor(F.col("n") * 8 / 10)
    totals = s.agg(*[F.coalesce(F.sum(F.when(label == k, train)), F.lit(0)).cast("long")
                     .alias(f"c{k}") for k in (0, 1, 2)])
    return totals.select(F.expr("stack(3, 0, c0, 1, c1, 2, c2) AS (label, count)")) \
        .select(F.col("label").cast("int"), F.col("count").cast("long"))


def review_model_text(df: DataFrame) -> DataFrame:
    """Add ``text``: the composed model text of the cleaned headline and body."""
    return df.withColumn("text", model_text("summary", "reviewText"))


def avg_length_by_class(df: DataFrame) -> DataFrame:
    """Per label: complete distinct reviews and mean model-text length in code points."""
    docs = eligible_reviews(df.select("review_id", "overall", "summary", "reviewText"))
    return (review_model_text(docs)
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.length("text")).alias("avg_length")))
