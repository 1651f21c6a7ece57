import random
import re

import pytest

from revsense.llm import quality_rules

SCHEMA = "doc_id long, text string, n_words string, quality int"


def plain_counts(text):
    """The counts of a text, computed one by one."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_counts_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a b c d", "a b c d e", "a a a a a a", "x\n\nx\n \n x\nx", "é#*$ ü|<> \x0b\x0cz\r\n#",
             "one two three four five six one two three four five", "  no break space"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in (9, 30, 200)]
    texts += ["\n".join(rng.choice(["a b", "c#", "", " "]) for _ in range(40)), "w " * 5000]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    got = quality_rules.text_statistics(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")).collect()
    for r in got[:-1]:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id]), texts[r.doc_id]
    assert got[-1].n_repeat_words == 5000


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose, a fifth of it shouted or full of symbols and labelled as poor."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(rng.randint(12, 60))]
        poor = i % 5 == 0
        text = " ".join(w.upper() + "!!" if i % 10 == 0 else w + "###" for w in words) if poor else " ".join(words)
        rows.append((i, text, "clash", 1))
        labels.append((i, 0 if poor else 1, None))
    docs = spark.createDataFrame(rows + [(5000, None, None, None), (5001, "", None, None)], SCHEMA)
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, text string")


def test_learned_rules_separate_texts_without_labels(corpus):
    docs, labels = corpus
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels.where("doc_id < 600")).collect()}
    assert len(got) == 902 and not got[5000].kept and not got[5001].kept
    right = [got[i].kept == bool(i % 5) for i in range(600, 900)]
    assert sum(right) / len(right) > 0.97


def test_without_labels_only_the_fixed_limits_hold(corpus):
    docs, labels = corpus
    got = quality_rules.judge_quality(docs, labels.where("doc_id < 0")).collect()
    assert len(got) == 902 and all(r.kept != r.base_failed for r in got)
    assert quality_rules.judge_quality(docs.where("doc_id < 0"), labels).count() == 0
