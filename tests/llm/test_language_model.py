import math
import random
import re
from collections import Counter

import numpy as np

from revsense.llm.language_model import Monotone, score_texts

SCHEMA = "doc_id long, text string, score string"


def test_every_number_is_found_and_no_other():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 40, 5000).astype(np.uint64))
    table = Monotone(values, 8)
    assert (table.find(values) == np.arange(len(values))).all()
    assert (table.find(values + np.uint64(1))[~np.isin(values + np.uint64(1), values)] == -1).all()


def test_counts_are_exact_and_the_model_beats_single_tokens(spark):
    rng = random.Random(3)
    follow = {w: rng.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text(n):
        words = [rng.choice("abcdefghij")]
        for _ in range(n):
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [text(rng.randint(5, 80)) for _ in range(300)] + [None, "", " \n", "New É words", "a " * 400_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = score_texts(docs, docs.where("doc_id < 200")).collect()
    assert len(got) == len(rows) + 3

    def tokens(t):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["</end>"]

    counts = Counter(w for t in texts[:200] + texts[:3] for w in tokens(t))
    total = sum(counts.values())
    for r in got:
        mine = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in counts for w in mine), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    fresh = [r for r in got if 200 <= r.doc_id < 300]
    assert sum(r.score for r in fresh) > 0.6 * sum(r.base_score for r in fresh)


def test_successors_of_rare_tokens_count(spark):
    # 70,000 frequent tokens, and a pair of rare ones that always stand together.
    common = " ".join(f"w{i}" for i in range(70_000))
    docs = spark.createDataFrame([(1, common, "x"), (2, common, "x"), (3, common, "x"), (4, "rare pair", "x"), (5, "pair rare", "x")], SCHEMA)
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 5")).collect()}
    total, size = 3 * 70_001 + 3, 70_003
    alone = {n: (n + 1) / (total + size + 1) for n in (1, 4)}
    want = math.log10(alone[1]) + math.log10(0.25 + 0.75 * alone[1]) + math.log10(0.25 + 0.75 * alone[4])
    assert math.isclose(got[4].score, want, rel_tol=1e-6)
    assert got[5].score < got[4].score - 3


def test_no_training_texts_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    got = score_texts(docs, docs.where("doc_id < 0")).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0)]
    assert score_texts(docs.where("doc_id < 0"), docs).count() == 0
