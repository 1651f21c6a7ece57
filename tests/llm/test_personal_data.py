import hashlib
import random
import re

from revsense.llm.personal_data import find_personal_data, mask_personal_data

SCHEMA = "doc_id long, text string, found string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        return 16 <= len(digits) <= 19 and (sum(odd) + sum(sum(divmod(2 * d, 10)) for d in even)) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text):
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
                    for m in re.finditer(pattern, text or "") if passes(kind, m[0]))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_formats_match_a_plain_search(spark):
    # All addresses and numbers here are made up for the test.
    parts = ["a@b.c_d@e.f", "x.y@mail.example.com.", "@", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.002.003.0004", "+1 (555) 010-9999", "+1-",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "é🙂", "\n", " ", "12", "a@b", "..", "+49 30 1234567 ", "00000000000000000000", "99999999999.1.1.1"]
    rng = random.Random(1)
    texts = [None, "", *parts, *["".join(rng.choices(parts, k=8)) for _ in range(150)]]
    texts += ["a" * 100_000, "1 " * 20_000, "a@b" + ".c" * 20_000, "+1" + "-" * 50_000]
    got = {r.doc_id: r for r in find_personal_data(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = plain_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text[:200]
        assert [got[i][f"n_{k}"] for k in PLAIN] == [want.count(f"{k}:") for k in PLAIN]
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    # Made-up phone numbers; the last ones lack the plus sign that the format asks for.
    texts = [f"please call my desk +1 555 010 {1000 + i} today" for i in range(40)] + ["please call my desk 555-010-4242 today", "order 555-010-4243 shipped"]
    got = {r.doc_id: r for r in find_personal_data(frame(spark, texts)).collect()}
    assert got[40].n_phone == 0 and got[40].spans == "phone:20:32"
    assert got[41].spans == ""


def test_many_unknown_identifiers_do_not_hide_each_other(spark):
    # Made-up numbers: as many without the plus sign as with it, in three ways of writing.
    texts = [f"please call my desk +1 555 010 {1000 + i} today" for i in range(40)]
    texts += [f"please call my desk {n}" for i in range(20) for n in (f"555-010-{4000 + i}.", f"555 010 {4000 + i} today")]
    texts += ["order 555 010 4243 shipped"]
    got = {r.doc_id: r.spans for r in find_personal_data(frame(spark, texts)).collect()}
    assert {got[i] for i in range(40, 80)} == {"phone:20:32"}
    assert got[80] == ""


def test_a_common_word_behind_an_identifier_lends_no_trust(spark):
    # Made-up phone and invoice numbers.
    texts = [f"call me at +1 555 010 {1000 + i} today" for i in range(12)] + [f"invoice 2024-11-{1000 + i} today" for i in range(300)]
    got = find_personal_data(frame(spark, texts)).where("doc_id >= 12 and spans <> ''")
    assert got.count() == 0


def test_masking_keeps_rows_and_columns(spark):
    docs = frame(spark, ["to a@b.io, from é 10.0.0.1!", None, "clean", "to a@b.io, from é 10.0.0.1!"]).unionAll(frame(spark, ["other a@b.io"]))
    got = mask_personal_data(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in got.collect() if r.text) == [
        (0, "other <email>"), (0, "to <email>, from é <ip>!"), (2, "clean"), (3, "to <email>, from é <ip>!")]
    assert got.count() == 5 and mask_personal_data(docs.where("doc_id < 0")).count() == 0
