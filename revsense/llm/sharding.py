"""Cutting a corpus into shards of near-equal size that keep copies together."""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from revsense.llm.corpus import buckets_for, read_corpus
from revsense.session import materialize, work_dir

#: Fences that one look at the group ends brings to the driver, at most.
FENCES = 8192


class Ends:
    """The ends of ordered groups, known as closely as the search has needed.

    ``table`` holds one ``end`` per group: the running total of sizes up to
    and with it. The driver keeps fences: pairs of the first and last end in
    a stretch. A fence is replaced by up to ``FENCES`` finer ones when an
    answer depends on what lies inside it, so a few narrow scans settle a
    search over any number of groups.
    """

    def __init__(self, table: DataFrame, total: int):
        self.table, self.total, self.fences = table, total, []
        self._look([(0, total)])

    def _look(self, stretches: list[tuple[int, int]]) -> None:
        step = max(1, -(-sum(hi - lo for lo, hi in stretches) // (FENCES // 2)))
        inside = " or ".join(f"(end >= {lo} and end <= {hi})" for lo, hi in stretches)
        finer = (self.table.where(inside).groupBy(F.floor(F.col("end") / step).alias("at"))
                 .agg(F.min("end"), F.max("end")).collect())
        kept = [f for f in self.fences if f not in set(stretches)]
        self.fences = sorted(kept + [(lo, hi) for _, lo, hi in finer])

    def around(self, limit: int) -> tuple[int, int]:
        """Bounds of the largest end that is not above the limit (0 if none)."""
        i = bisect.bisect_right(self.fences, (limit, float("inf"))) - 1
        if i < 0:
            return 0, 0
        first, last = self.fences[i]
        return (last, last) if last <= limit else (first, limit)

    def refine(self, limits: list[int]) -> bool:
        """Look inside the fences that leave an answer open; False if none does."""
        found = {self.fences[bisect.bisect_right(self.fences, (x, float("inf"))) - 1]
                 for x in limits if len(set(self.around(x))) > 1}
        if found:
            self._look(sorted(found))
        return bool(found)

    def floor(self, limit: int) -> int:
        """The largest end that is not above the limit (0 if none)."""
        while self.refine([limit]):
            pass
        return self.around(limit)[0]

    def ceil(self, limit: int) -> int:
        """The smallest end, or 0, that is not below the limit."""
        below = self.floor(limit)
        if below == limit or limit <= 0:
            return max(0, below)
        i = bisect.bisect_right(self.fences, (limit, float("inf")))
        return self.fences[i][0] if i < len(self.fences) else self.total


def smallest_capacity(ends: Ends, shards: int, widest: int) -> int:
    """The smallest shard capacity with which greedy filling needs no more than ``shards``."""
    def fill(capacity: int, side: int) -> list[int]:
        limits, at = [], 0
        for _ in range(shards):
            limits.append(min(ends.total, at + capacity))
            at = ends.around(limits[-1])[side]
        return [*limits, at]

    def first_full(side: int) -> int:
        low = max(-(-ends.total // shards), widest)
        high = -(-ends.total // shards) + widest
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if fill(middle, side)[-1] == ends.total else (middle + 1, high)
        return low

    while (sure := first_full(0)) > (possible := first_full(1)):
        ends.refine(fill(sure, 0)[:-1] + fill(sure - 1, 0)[:-1] + fill(possible, 1)[:-1])
    return sure


def cut_points(ends: Ends, shards: int, capacity: int) -> list[int]:
    """Ends of all shards but the last, with no shard above the capacity.

    Greedy filling from the right tells how early each cut may lie. Within
    that bound and the capacity, every cut goes as near as it can to an equal
    share of what is left, so one oversized group leaves no shard empty.
    """
    earliest = [ends.total]
    for _ in range(shards - 1):
        earliest.append(ends.ceil(earliest[-1] - capacity))
    cuts, at = [], 0
    for left, least in zip(range(shards, 1, -1), earliest[:0:-1], strict=True):
        aim, most = at + (ends.total - at) // left, ends.floor(at + capacity)
        near = min((ends.floor(aim), ends.ceil(aim)), key=lambda x: abs(x - aim))
        at = max(at, least, min(near, most))
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal size in bytes.

    Equal texts form an atomic group and stay together. Groups are ordered by
    a hash of their text; the smallest feasible capacity is found by search
    over contiguous cuts of that order. Since the order is a function of the
    text, a document's shard follows from comparing its hash with the cuts:
    no join moves the documents, and a group of copies of any size costs one
    row per task.

    A document's size is its UTF-8 bytes plus 1; a null text has no bytes.
    An empty table gives an empty result; repeated rows are placed row by row.
    Returns doc_id, size, text_crc32, law (``bytes``), shard, slot (gapless
    from 0 within a shard) and grown_shard (null: this law does not keep
    documents in place when a shard is added).
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")),
                       f"{folder}/rows")
    n_rows, total = rows.agg(F.count(F.lit(1)), F.sum("size")).first()
    n = buckets_for(n_rows)

    # Buckets are ranges of the hash, so order within and between buckets is the order of keys.
    span = F.shiftright((F.shiftright("key", 44) + F.lit(2 ** 19)) * F.lit(n), 20)
    groups = rows.groupBy("key").agg(F.sum("size").alias("size")).withColumn("span", span)
    groups = materialize(groups, f"{folder}/groups")
    before = (groups.groupBy("span").agg(F.sum("size").alias("sum"))
              .select("span", (F.sum("sum").over(W.orderBy("span")) - F.col("sum")).alias("before")))
    running = F.sum("size").over(W.partitionBy("span").orderBy("key"))
    ends = materialize(groups.join(F.broadcast(before), "span")
                       .select("key", "size", (F.col("before") + running).alias("end")), f"{folder}/ends")

    cuts = []
    if total:
        known = Ends(ends.select("end"), total)
        cuts = cut_points(known, shards, smallest_capacity(known, shards, groups.agg(F.max("size")).first()[0]))
    last_keys = dict(ends.where(F.col("end").isin(cuts)).select("end", "key").collect()) if cuts else {}
    shard = sum((F.when(F.col("key") > last_keys[x], 1).otherwise(0) if x else F.lit(1) for x in cuts), F.lit(0))

    placed = rows.withColumn("shard", shard.cast("int")).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(n)))
    offsets = (placed.groupBy("shard", "part").count()
               .select("shard", "part", (F.sum("count").over(W.partitionBy("shard").orderBy("part"))
                                         - F.col("count")).alias("offset")))
    rank = F.row_number().over(W.partitionBy("shard", "part").orderBy("doc_id", "key"))
    return (placed.withColumn("rank", rank).join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("offset") + F.col("rank") - 1).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into eight shards of near-equal bytes, copies together."""
    return shard_documents(read_corpus(spark, tables_dir, "documents"))
