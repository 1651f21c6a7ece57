"""Seeded sampling: class balancing, down- and oversampling, shuffles, splits.

Every choice follows a seeded hash of the review key, so results are
repeatable and do not depend on partitioning. Exact counts come from the cuts
of :mod:`revsense.operators.ordering`, for which only a few buckets of keys are
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.operators.ordering import hash_cuts, is_before, range_positions, seeded_hash, unit_interval
from revsense.functions.labels import rating_to_label
from revsense.operators.prepare import drop_incomplete
from revsense.session import materialize, work_dir


def expand_copies(df: DataFrame, copies) -> DataFrame:
    """Repeat each row ``copies`` times (zero drops it); adds ``copy`` from 1."""
    return (df.withColumn("_copies", copies)
            .filter(F.col("_copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_copies"))


def resample_classes(reviews: DataFrame, plan: dict[int, str], target: int = 1500,
                     seed: int = 42) -> DataFrame:
    """Resample labelled distinct reviews per class.

    ``plan`` maps a label to 'over' or 'down'; other labels are dropped. The
    output has one row per chosen copy with ``review_id``, ``label`` and
    ``copy``, plus every other input column.
    """
    if target < 0:
        raise ValueError("target must not be negative")
    n, h = F.col("n"), seeded_hash(seed, "sample", "review_id")
    over = F.col("label").isin(*[label for label, how in plan.items() if how == "over"])
    # Oversampling takes every review floor(target / n) times and the first target mod n once more;
    # downsampling takes the first target reviews once.
    chosen = materialize(reviews.filter(F.col("label").isin(*plan)).distinct().withColumn("_h", h),
                         work_dir(reviews.sparkSession, "sample"))
    cuts = hash_cuts(chosen.select("label", "review_id", "_h"), "label", "review_id",
                     {"_first": lambda n: F.when(over, F.lit(target) % n).otherwise(F.least(n, F.lit(target)))})
    copies = (F.when(over, F.floor(F.lit(target) / n)).otherwise(0)
              + is_before(F.col("_h"), "review_id", "_first").cast("int")).cast("int")
    return expand_copies(chosen.join(cuts, "label"), copies).select(*reviews.columns, "copy")


def downsample_class(reviews: DataFrame, label: int = 2, target: int = 1500,
                     seed: int = 42) -> DataFrame:
    """At most ``target`` distinct random reviews of one class."""
    return resample_classes(reviews, {label: "down"}, target, seed)


def oversample_class(reviews: DataFrame, label: int = 0, target: int = 1500,
                     seed: int = 42) -> DataFrame:
    """Exactly ``target`` rows of one class from repeated reviews (none if empty)."""
    return resample_classes(reviews, {label: "over"}, target, seed)


def balance_classes(reviews: DataFrame, target: int = 1500, seed: int = 42) -> DataFrame:
    """Oversample negative and neutral, downsample positive, to ``target`` each."""
    return resample_classes(reviews, {0: "over", 1: "over", 2: "down"}, target, seed)


def balanced_counts(label_counts: DataFrame, target: int = 1500) -> DataFrame:
    """Class sizes balancing gives: ``target`` for labels 0 and 1, min(target, n)
    for label 2, nothing for an empty class."""
    n = F.col("count")
    after = F.when(F.col("label") == 2, F.least(n, F.lit(target))).otherwise(F.lit(target))
    return label_counts.filter(n > 0).select("label", after.cast("long").alias("count"))


def class_distribution(label_counts: DataFrame, target: int = 1500) -> DataFrame:
    """Training rows per label before and after balancing."""
    before = label_counts.filter(F.col("count") > 0).select(F.lit("before").alias("stage"),
                                                            "label", "count")
    after = balanced_counts(label_counts, target).select(F.lit("after").alias("stage"),
                                                         "label", "count")
    return before.unionByName(after)


def shuffle_rows(df: DataFrame, seed: int = 42, key: str = "review_id") -> DataFrame:
    """Every row (repeats included) with a seeded random ``position`` 1..N.

    Rows sort by a seeded hash of the key; identical copies of a key share
    that hash, so a per-row id breaks their ties and lets the range
    partitioner split even a key copied into a third of all rows. Which copy
    takes which of its adjacent positions does not change the result.
    """
    keyed = df.withColumns({"_h": seeded_hash(seed, "shuffle", key),
                            "_tie": F.monotonically_increasing_id()})
    return range_positions(keyed, order=["_h", key, "_tie"]).drop("_h", "_tie")


def random_split(df: DataFrame, weights: Sequence[float] = (0.9, 0.1),
                 names: Sequence[str] = ("train", "validation"), seed: int = 42,
                 key: str = "review_id") -> DataFrame:
    """Assign each row a split by its own seeded hash alone.

    A rerun, a repartition or added rows never move an existing key. Split
    sizes are binomial around the weights.
    """
    if len(weights) != len(names) or not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights and names must pair up, weights non-negative")
    total = float(sum(weights))
    u = unit_interval(seeded_hash(seed, "random_split", key))
    expr = F.lit(names[-1])
    bound = 0.0
    cuts = []
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        cuts.append((bound, name))
    for bound, name in reversed(cuts):
        expr = F.when(u < bound, F.lit(name)).otherwise(expr)
    return df.withColumn("split", expr)


def equal_folds(df: DataFrame, folds: int, seed: int = 42, key: str = "review_id") -> DataFrame:
    """Divide rows at random into folds 1 to ``folds`` whose numbers of keys differ by at most one.

    Rows of one key share a fold. Which fold that is follows the seeded order of
    the keys, so it is repeatable and independent of partitioning.
    """
    if folds < 1:
        raise ValueError("folds must be positive")
    h = seeded_hash(seed, "fold", key)
    keys = materialize(df.select(F.lit(0).alias("_all"), key).distinct().withColumn("_h", h), work_dir(df.sparkSession, "fold-keys"))
    ends = {f"_fold{i}": lambda n, i=i: F.floor(n * i / folds) for i in range(1, folds)}
    if not ends:
        return df.withColumn("fold", F.lit(1))
    cuts = hash_cuts(keys, "_all", key, ends).select(F.struct(*ends)).scalar()
    return df.withColumn("fold", sum([(~is_before(h, key, cuts[end])).cast("int") for end in ends], F.lit(1)))


def eligible_for_sampling(df: DataFrame) -> DataFrame:
    """Narrow projection of complete reviews with their label.

    Copies of a review are left in: the samplers reduce them to one row
    (map-side first) before ranking.
    """
    return drop_incomplete(df.select("review_id", "reviewText", "overall")) \
        .select("review_id", rating_to_label("overall").alias("label"))
