import random

import numpy as np
import pyarrow as pa
import pytest

from revsense.llm.toxicity import best_segments, drop_toxic, fit_toxicity, score_toxicity
from revsense.llm.word_hashes import hash_words, slices

SCHEMA = "doc_id long, text string, toxic string"
INSULTS = ["blorp", "snarg", "vexling"]  # made-up insults


def all_maximal(scores):
    """Maximal segments by the definition: the best segment, then those left and right of it."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    _, _, i, j = best
    return all_maximal(scores[:i]) + [(i, j)] + [(a + j, b + j) for a, b in all_maximal(scores[j:])]


def test_segments_match_their_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-1.37, -1.37, rng.uniform(0.1, 4)]) for _ in range(rng.randint(0, 14))]
        hits = [i for i, s in enumerate(scores) if s > 0]
        got = best_segments(hits, [scores[i] for i in hits], -1.37)
        assert [(a, b) for a, b, _ in got] == all_maximal(scores)
        assert np.allclose([s for *_, s in got], [sum(scores[a:b]) for a, b, _ in got])


def test_word_hashes_depend_on_the_word_alone():
    texts = ["One two", None, "", "two ONE\n", " öne  two", "x" * 3_000_000 + " two"]
    seen = {}
    for row, _, data, offsets in slices(pa.array(["cut", *texts])[1:]):
        words = hash_words(data, offsets)
        for i in range(len(offsets) - 1):
            own = slice(words.firsts[i], words.firsts[i + 1])
            expected = (texts[row + i] or "").split()
            assert len(words.hashes[own]) == len(expected)
            for word, value in zip(expected, words.hashes[own].tolist(), strict=True):
                assert seen.setdefault(word.lower(), value) == value
    assert len(set(seen.values())) == len(seen)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(800):
        words = ["".join(rng.choices("abcdeimnorst", k=rng.randint(2, 7))) for _ in range(rng.randint(15, 120))]
        toxic = i % 6 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic), None))
    rows += [(900, None, None), (901, "", None), (902, "fine words " * 50_000 + "you blorp snarg vexling blorp", None)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text string")


def test_held_out_texts_are_told_apart(corpus):
    docs, labels = corpus
    model = fit_toxicity(docs, labels.where("doc_id < 600"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(got) == 803 and all(0 <= r.score <= 1 for r in got.values())
    right = [(got[i].score >= 0.5) == (i % 6 == 0) for i in range(600, 800)]
    assert sum(right) / len(right) > 0.97
    assert got[900].score < 0.5 and got[901].score < 0.5
    assert any("blorp" in p for p in got[902].passages)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.score < 0.5}


def test_no_labels_reject_nothing(corpus):
    docs, labels = corpus
    for some in (labels.where("doc_id < 0"), labels.where("toxic = 0")):
        assert drop_toxic(docs, fit_toxicity(docs, some)).count() == 803
    assert score_toxicity(docs.where("doc_id < 0"), fit_toxicity(docs.where("doc_id < 0"), labels)).count() == 0
