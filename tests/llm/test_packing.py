import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revsense.llm.packing import Bm25Index, WordTokenizer, fill_windows, pack_corpus, pack_documents, split_at_powers_of_two

# Texts made up for these tests: blanks of all kinds, special tokens, other scripts.
ODD_TEXTS = ["", "  ", "a  b", "a \n b", "a\n\n  b c ", " a", "x<|endoftext|> y  <|endoftext|>", "don't  'll stop",
             "a\x1c b \x1f c", "日本語 テキスト 12 345", " \t x", "  é　 b", "😀 😀😀  x",
             " <|endoftext|> z", "one.\nTwo\n\nthree, 'four'", "\n", "é.\né,\n"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_tokenizer_gives_the_ids_of_its_definition(spark, sf01, definition):
    texts = [r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").collect()] + ODD_TEXTS
    plain = Tokenizer.from_str(definition)
    for text, ids in zip(texts, WordTokenizer(definition).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_are_encoded_once_whatever_follows_them(definition, monkeypatch):
    codec, encoded = WordTokenizer(definition), []
    plain = codec.latin.encode_ordinary
    monkeypatch.setattr(codec.latin, "encode_ordinary", lambda text: encoded.append(text) or plain(text))
    codec.encode(["A word, a word. A word!\nA word\nof a word; word"] * 3)
    assert "".join(encoded).count("word") == 1


def test_neighbours_follow_the_bm25_formula():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 12, rng.integers(1, 30)).astype(np.uint32) for _ in range(40)]
    index, mean = Bm25Index(docs), np.mean([len(d) for d in docs])

    def score(query, doc):
        total = 0.0
        for term in set(query.tolist()):
            n, tf = sum(term in d for d in docs), int((doc == term).sum())
            total += np.log1p((40 - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return total

    unused = rng.random(40) < 0.7
    for query in range(40):
        got = index.neighbours(query, unused)
        assert sorted(got) == np.flatnonzero(unused).tolist()
        scores = [score(docs[query], docs[d]) for d in got]
        assert all(a >= b - 1e-9 for a, b in zip(scores, scores[1:]))


def test_windows_are_full_and_prefer_neighbours():
    one, two = np.arange(10, dtype=np.uint32), np.arange(100, 110, dtype=np.uint32)
    windows = list(fill_windows([one, two, one + 0, two + 0], 20))
    assert windows == [[(0, 0, 10), (2, 0, 10)], [(1, 0, 10), (3, 0, 10)]]
    rest = list(split_at_powers_of_two([(0, 0, 5), (1, 2, 8)]))
    assert rest == [[(0, 0, 5), (1, 2, 5)], [(1, 5, 7)], [(1, 7, 8)]]


def check(rows, texts, definition, window):
    """Every id lies in exactly one piece, in order, and sequences are full or a power of two long."""
    plain = Tokenizer.from_str(definition)
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.ids))
        assert r.doc_tokens == len(plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) + 1
    for doc_id, text in texts.items():
        ids = b"".join(i for _, i in sorted(documents.pop(doc_id)))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    assert not documents
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == window or (end < window and end & (end - 1) == 0)


def test_every_token_is_packed_once(spark, definition):
    texts = dict(enumerate([None, *ODD_TEXTS, "long " * 500, "same words", "same words"]))
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, ids string")
    for window in (64, 2048):
        rows = pack_documents(docs, definition, window).collect()
        check(rows, texts, definition, window)
        again = pack_documents(docs.repartition(5), definition, window).collect()
        assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, again), key=repr)


def test_repeated_and_missing_ids_and_empty_tables(spark, definition):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (1, "c"), (1, "c")], "doc_id long, text string")
    rows = pack_documents(docs, definition).collect()
    assert sum(r.length for r in rows) == 3 + 1 + 2 + 2
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_corpus_leaves_no_padding(spark, sf01):
    rows = pack_corpus(spark, sf01).groupBy("sequence_id").sum("length").collect()
    assert all(r[1] == 2048 or r[1] & (r[1] - 1) == 0 for r in rows)
