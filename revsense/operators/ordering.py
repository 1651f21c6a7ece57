"""Seeded hashing and exact, distributed row positions.

Samplers and splits here must be repeatable for a seed and independent of how
the input is partitioned. Each row gets a 64-bit hash of (seed, purpose, key);
ordering rows by that hash gives a random but fixed order.

Exact cuts of such an order (after "exactly floor(0.8 n)" rows) are found
without ranking the rows: they are counted per ordered bucket of the hash's
top bits, and only the buckets that hold a cut are sorted. A hot group, even one
holding a third of all rows, is spread over every bucket. One global order
with hot values (many rows sharing a time, or copies of a key) is ranked by
range partitions and per-partition offsets instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsense.session import materialize, work_dir

MIN_BUCKET_BITS, MAX_BUCKET_BITS = 8, 24
#: Rows of a table per hash bucket, about which a bucket with a cut sorts.
ROWS_PER_BUCKET = 10_000


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """64-bit hash of the seed, a purpose tag and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[F.col(k) if isinstance(k, str) else k
                                                          for k in keys])


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a hash read as unsigned: buckets in hash order.

    Within one bucket every hash has the same sign bit, so signed comparison
    inside a bucket agrees with the unsigned bucket order.
    """
    return F.shiftrightunsigned(h, 64 - bits)


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a double uniform on [0, 1)."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def _unsigned(h: Column) -> Column:
    """A number whose signed order is the unsigned order of the hash."""
    return h.bitwiseXOR(F.lit(-1 << 63))


def hash_cuts(keys: DataFrame, group: str, key: str, ranks: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Where each group's order by hash is cut after given ranks.

    ``keys`` is a stored table of distinct (group, key, ``_h``). Each of ``ranks``
    gives the last rank before a cut from the group's size ``n``. Returns one
    row per group: the group, ``n``, and for each cut the place of that last
    row, for use with :func:`is_before`.

    No row is ranked that is not near a cut: hashes are counted per group and
    bucket, and only the buckets that hold a cut are sorted. Any group, however
    large, is spread over all buckets.
    """
    folder = work_dir(keys.sparkSession, "cuts")
    bits = min(MAX_BUCKET_BITS, max(MIN_BUCKET_BITS, (keys.count() // ROWS_PER_BUCKET).bit_length()))
    keys = keys.withColumn("_bucket", hash_bucket(F.col("_h"), bits))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(
        keys.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
        .select(group, "_bucket", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                F.sum("_size").over(whole).alias("n")), f"{folder}/sizes")
    cuts = F.array(*[F.struct(F.lit(name).alias("_cut"), rank(F.col("n")).cast("long").alias("_rank")) for name, rank in ranks.items()])
    # Stored, these few rows have a known size, so the keys need no shuffle to meet them.
    wanted = materialize(sizes.select("*", F.inline(cuts)).filter("_rank > _offset AND _rank <= _offset + _size")
                         .select(group, "_bucket", "_cut", (F.col("_rank") - F.col("_offset")).alias("_rank")), f"{folder}/wanted")
    in_bucket = Window.partitionBy(group, "_bucket", "_cut").orderBy("_h", key)
    last = (keys.join(wanted, [group, "_bucket"]).withColumn("_at", F.row_number().over(in_bucket)).filter("_at = _rank")
            .groupBy(group).agg(*[F.max(F.when(F.col("_cut") == name, F.struct(_unsigned(F.col("_h")).alias("h"), F.col(key).alias("key"))))
                                  .alias(name) for name in ranks]))
    return materialize(sizes.select(group, "n").distinct().join(last, group, "left"), f"{folder}/cuts")


def is_before(h: Column, key: Column | str, cut: Column | str) -> Column:
    """Whether a row comes no later than the last row before a cut; false where the cut is at the start."""
    place = F.struct(_unsigned(h).alias("h"), (F.col(key) if isinstance(key, str) else key).alias("key"))
    return F.coalesce(place <= (F.col(cut) if isinstance(cut, str) else cut), F.lit(False))


def range_positions(df: DataFrame, order: Sequence[Column | str], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based position of every row in one global order.

    ``order`` must be unique per row. Rows are range-partitioned on it (the
    sampled boundaries split any hot value range evenly), sorted inside each
    partition and numbered there; per-partition counts, one row per
    partition, give the offsets. There are at least as many range partitions
    as input splits, so each stays about a split's size. The numbered
    rows are written to the shared folder before they are counted, so that
    rows and offsets come from the same partitions.
    """
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                          df.rdd.getNumPartitions())
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_rp_id", F.monotonically_increasing_id()))
    ranged = ranged.withColumns({"_rp_part": F.shiftright("_rp_id", 33),
                                 "_rp_idx": F.col("_rp_id").bitwiseAND((1 << 33) - 1)})
    ranged = materialize(ranged, work_dir(df.sparkSession, "ranks"))
    sizes = ranged.groupBy("_rp_part").agg(F.count(F.lit(1)).alias("_rp_n"))
    before = Window.orderBy("_rp_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_rp_part", F.coalesce(F.sum("_rp_n").over(before), F.lit(0)).alias("_rp_off"))
    return (ranged.join(F.broadcast(offsets), "_rp_part")
            .withColumn(out, (F.col("_rp_off") + F.col("_rp_idx") + 1).cast("long"))
            .drop("_rp_id", "_rp_part", "_rp_idx", "_rp_off"))
