import itertools
import random
import zlib

import pytest

from revsense.llm import sharding

SCHEMA = "doc_id long, text string, size int, shard string"


def brute_capacity(sizes, shards):
    """The least possible largest sum over contiguous cuts, by dynamic programming."""
    sums = [0, *itertools.accumulate(sizes)]
    best = sums[:]
    for _ in range(shards - 1):
        best = [min(max(best[i], sums[j] - sums[i]) for i in range(j + 1)) for j in range(len(sums))]
    return best[-1]


@pytest.mark.parametrize("seed", range(4))
def test_capacity_is_the_minimax_and_cuts_keep_to_it(spark, seed, monkeypatch):
    monkeypatch.setattr(sharding, "FENCES", 16)
    rng = random.Random(seed)
    sizes = [rng.randint(1, 50) for _ in range(60)] + [400] * (seed % 2)
    rng.shuffle(sizes)
    shards = 3 + seed
    sums = list(itertools.accumulate(sizes))
    ends = sharding.Ends(spark.createDataFrame([(x,) for x in sums], "end long"), sums[-1])
    capacity = sharding.smallest_capacity(ends, shards, max(sizes))
    assert capacity == brute_capacity(sizes, shards)
    cuts = [0, *sharding.cut_points(ends, shards, capacity), sums[-1]]
    assert all(c in (0, *sums) for c in cuts)
    assert all(0 < b - a <= capacity for a, b in itertools.pairwise(cuts))


def test_shards_hold_every_row_and_keep_copies_together(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["", None, "copy é " * 9, f"text {i} " * rng.randint(1, 40)]), 1, "x") for i in range(300)]
    rows += rows[:20] + [(900 + i, "long " * 3000, 1, "x") for i in range(2)]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r["size"] == len(texts[r.doc_id].encode()) + 1 for r in got)
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in got)
    homes = {}
    for r in got:
        assert homes.setdefault(texts[r.doc_id], r.shard) == r.shard
        assert r.law == "bytes" and r.grown_shard is None
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_an_empty_table_gives_no_rows(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
