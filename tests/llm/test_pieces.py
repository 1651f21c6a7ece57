import hashlib
import random

import pytest
import sentencepiece

from revsense.llm.pieces import PieceCodec, decode_documents, encode_documents, read_model, round_trip

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def texts():
    rng = random.Random(4)
    parts = ["the", " ", "  ", "\n", "\t", "é", "▁", "中文字符", "🙂", "aaaaaaa", "tion", "!!", "\x00", "ing", "1234567", "ﬁ", "ł", "<s>", "</s>", "<0x41>", "def f(x):", "​"]
    out = [None, "", " ", "a", "\n\n  x", " lead", "trail  ", "Hello World", "abababab" * 50, "a" * 3000, " " * 5001 + "end", "word " * 4000]
    out += [" " * n + "x" * (n % 3) for n in range(1, 100)]
    return out + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)]


def test_ids_and_decoded_texts_equal_the_library(model, library):
    codec = PieceCodec(model)
    for text, ids in zip(texts(), codec.encode(texts()), strict=True):
        assert ids == library.encode(text or ""), repr(text)[:200]
        assert codec.decode(ids) == library.decode(ids)


def test_documents_round_trip_row_by_row(spark, model, library):
    rows = [(i, t, "clash") for i, t in enumerate(texts()[:60])] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    got = round_trip(docs, model).collect()
    assert len(got) == 120
    for r in got:
        ids = library.encode(rows[r.doc_id][1] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    back = decode_documents(encode_documents(docs, model), model).collect()
    assert {(r.doc_id, r.text) for r in back} == {(i, (t or "").replace("▁", " ")) for i, t, _ in rows}
    assert round_trip(docs.where("doc_id < 0"), model).count() == 0
