import random

from revsense.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, kept string"


def plain(texts):
    """The same removal, window by window."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen.update(windows)
        out[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(data) if k not in gone))
    return out


def test_removal_matches_a_plain_search(spark):
    rng = random.Random(9)
    passages = ["".join(rng.choices("abcdé ", k=n)) for n in (44, 49, 50, 51, 70, 300)]
    texts = {7 * i % 101: "".join(rng.choice([*passages, "x" * 60, "".join(rng.choices("efgh", k=30))]) for _ in range(rng.randint(0, 9))) for i in range(100)}
    texts |= {200: None, 201: "", 202: "z" * 49, 203: "z" * 50, 204: "z" * 120, 205: "long text " * 120_000, 206: "long text " * 20}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == plain(texts)


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same " * 30, "x"), (1, "same " * 30, "x")], SCHEMA)
    assert [r.n_removed for r in remove_repeats(docs).collect()] == [0, 0]
    docs = spark.createDataFrame([(1, "same " * 30, "x"), (2, "same " * 30, "x"), (2, "other words, " * 9, "x"), (None, "same " * 30, "x")], SCHEMA)
    assert sorted((r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()) == [(117, 0), (150, 0), (150, 0), (150, 150)]
    assert remove_repeats(docs.where("doc_id < 0")).count() == 0
