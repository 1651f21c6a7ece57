import random

import numpy as np
import pyarrow as pa
import pytest

from revsense.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, class_id string"


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similarity_with_even_weights_is_the_jaccard_index():
    rng = random.Random(1)
    base = [rng.choices("abcdefghijklmnop", k=80) for _ in range(300)]
    texts = [(" ".join(w), " ".join(w[:rng.randint(0, 80)] + rng.choices("qrstuv", k=rng.randint(0, 9)))) for w in base] + [("", ""), (None, "a"), ("A b", "a  B")]
    got = nd.similarity(pa.array([a for a, _ in texts]), pa.array([b for _, b in texts]), np.ones(1 << nd.SLOT_BITS, np.float32))
    for (a, b), value in zip(texts, got, strict=True):
        one, two = shingle_set(a), shingle_set(b)
        if len(one) == len((a or "").split()) - 4 and len(two) == len((b or "").split()) - 4:
            assert abs(value - len(one & two) / len(one | two)) < 1e-6
    assert got[-3:].tolist() == [0, 0, 1]


def test_blocks_find_the_chains_of_a_plain_comparison():
    rng = random.Random(4)
    texts = ["", None, "a b", "a b", "one line\n" * 40, "one line\n" * 55]
    for _ in range(8):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        texts += [" ".join(base[rng.randrange(15):] + ["x"] * rng.randrange(4)) for _ in range(6)]
    idf = np.random.default_rng(3).uniform(1, 1.2, 1 << nd.SLOT_BITS).astype(np.float32)
    n = len(texts)
    first = list(range(n))
    pairs = [(i, j) for i in range(n) for j in range(i)]
    alike = nd.similarity(pa.array([texts[i] for i, _ in pairs]), pa.array([texts[j] for _, j in pairs]), idf)
    for (i, j), s in zip(pairs, alike, strict=True):
        if s >= nd.SIMILARITY:
            low, high = sorted((first[i], first[j]))
            first = [low if f == high else f for f in first]
    assert nd.linked_texts(pa.array(texts), idf).tolist() == first
    assert 0 < sum(f != i for i, f in enumerate(first)) < n - 8


def test_samples_agree_as_often_as_sets_are_similar():
    rng = random.Random(2)
    words = [f"w{rng.random()}" for _ in range(400)]
    idf = np.random.default_rng(3).uniform(1, 6, 1 << nd.SLOT_BITS).astype(np.float32)
    pairs = [(" ".join(rng.sample(words, 100)),) for _ in range(400)]
    pairs = [(t, t.rsplit(" ", 12)[0]) for t, in pairs]
    bands = []
    for side in (0, 1):
        texts = pa.array([p[side] for p in pairs])
        bands.append(np.concatenate([nd.band_keys(k, t, end - row, idf) for row, end, k, t in nd.shingles(texts)]))
    alike = nd.similarity(pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]), idf)
    assert abs((bands[0] == bands[1]).mean() - (alike ** nd.ROWS).mean()) < 0.03


@pytest.mark.parametrize("block", [4, nd.BLOCK])
def test_classes_hold_copies_and_edited_copies(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    rng = random.Random(6)

    def prose(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]

    rows, want = [], {}

    def add(text, group):
        rows.append((len(rows), text, "clash"))
        want[len(rows) - 1] = group

    shared = prose(60)
    for g in range(40):
        add(" ".join(prose(120)), f"alone{g}")
        add(" ".join(shared + prose(150)), f"passage{g}")
    for g in range(12):
        base = prose(200)
        for _ in range(2 if g else 150):
            edited = list(base)
            edited[rng.randrange(200)] = "edited"
            add(" ".join(edited), f"near{g}")
    for text in ("", None, "", "same words", "same words"):
        add(text, "empty" if not text else "short")
    add("other words", "other")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(docs).collect()}
    firsts = {}
    for i, group in want.items():
        firsts.setdefault(group, i)
    assert got == {i: firsts[group] for i, group in want.items()}
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(firsts.values())


def test_an_empty_table_has_no_classes(spark):
    assert nd.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
