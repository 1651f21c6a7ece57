import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from revsense.functions.messages import parse_message, rejection_reason
from revsense.operators import messages
from revsense.schemas import BROKER_RECORD


def strict_reason(raw):
    """Brute-force check: Python's JSON parser without NaN/Infinity."""
    if raw is None or raw.strip(b" \t\r\n") == b"":
        return "blank"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=no_constants)
    except ValueError:
        return "not_json"
    return None if isinstance(value, dict) else "not_object"


# Hand-made message values covering each rejection rule; not real traffic.
VALUES = [
    b'{"a": 1}', b'{"a": 1} junk', b"{'a': 1}", b"{bad", b"[1,2]", b'"x"', b"42", b"null", b"true",
    b' {"a":1}\n', b'{"a":1}{"b":2}', b'{"a":NaN}', b"", b"   ", None, b'\xff\xfe{"a":1}',
    b'{"a":"}"} x', b"[1] 2", b"42 43", b'"a" "b"', b'{"a":[1,{"b":"]"}]}', b'{"a":1}}',
    b'{"a":1}]', b'{"a":"\\u00e9\\ud83d\\ude00"}', b'{"a":"x\\"y"}  ', b'{"a":1,}', b'{"a":01}',
    b'\t\r\n', b'{"a":{"b":[]}} ,', b'{}', b'[]', b'{"a": -1.5e3}', "{\"a\": \"café\"}".encode(),
    # Line ends that are no JSON white space.
    *[f"{v}{end}".encode() for v in ("", "true", '"x"', '{"a":1}', " ") for end in ("\u2028", "\x85", "\u2029", "\x0b")],
]


def frame(spark, values):
    rows = [(0, i, None, None, bytearray(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BROKER_RECORD)


def test_reasons_match_strict_parser(spark):
    got = {r.offset: r.reason for r in messages.validate(frame(spark, VALUES)).collect()}
    assert got == {i: strict_reason(v) for i, v in enumerate(VALUES)}


def test_reasons_match_strict_parser_on_topic_tables(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        for table in ("raw_messages", "scored_messages"):
            path = os.path.join(folder, f"{table}.parquet")
            want = {(r["partition"], r["offset"]): strict_reason(r["value"])
                    for r in pq.read_table(path).to_pylist()}
            df = spark.read.schema(BROKER_RECORD).parquet(path)
            got = {(r.partition, r.offset): r.reason for r in messages.validate(df).collect()}
            assert got == want


# A made-up review message with fields of the wrong JSON type.
DECODE_CASES = [
    b'{"reviewerID": "A1", "asin": "B0", "overall": "5.0", "unixReviewTime": 1700000000, "label": 2}',
    b'{"reviewerID": 123, "overall": 5, "unixReviewTime": 1.5, "label": 2.5, "summary": null}',
    b'{"overall": 4.5, "reviewText": "caf\\u00e9 \\ud83d\\ude00", "reviewTime": "01 2, 2024"}',
    b'{bad',
]


def test_decode_types(spark):
    rows = {r.offset: r for r in messages.decode(frame(spark, DECODE_CASES)).collect()}
    assert rows[0].reviewerID == "A1" and rows[0].overall is None and rows[0].unixReviewTime == 1700000000
    assert rows[0].label == 2
    assert rows[1].reviewerID is None and rows[1].overall == 5.0 and rows[1].unixReviewTime is None
    assert rows[1].label is None and rows[1].summary is None
    assert rows[2].overall == 4.5 and rows[2].reviewText == "café 😀"
    assert all(rows[3][c] is None for c in messages.RAW_FIELDS)


def test_encode_then_decode_round_trips(spark, sf01):
    raw = spark.read.schema(BROKER_RECORD).parquet(os.path.join(sf01, "raw_messages.parquet"))
    enriched, _ = messages.enrich(raw)
    encoded = messages.encode(enriched)
    for r in encoded.limit(50).collect():
        assert "null" not in json.loads(r.value).values()
    again = messages.decode(encoded.withColumn("value", F.col("value").cast("binary"))
                            .select("partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"),
                                    F.lit(None).cast("binary").alias("key"), "value"))
    cols = ["partition", "offset", *messages.RAW_FIELDS]
    back = again.select(*cols)
    assert back.exceptAll(enriched.select(*cols)).count() == 0
    assert enriched.select(*cols).exceptAll(back).count() == 0


# Made-up scored messages: predictions of every shape the topic carries.
SCORED = [
    b'{"reviewerID": "A", "asin": "B", "text": "t", "filtered": ["x", ""], "prediction": 2.0}',
    b'{"reviewerID": "A", "prediction": 1}',
    b'{"prediction": 7.0, "filtered": null}',
    b'{"prediction": null}',
    b'{"prediction": "2"}',
    b'{"asin": "B"}',
    b'{"prediction": 0.0, "text": 5}',
    b'[1]',
]


def test_scored_projection_and_records(spark):
    df = frame(spark, SCORED)
    proj = {r.offset: r for r in messages.scored_projection(df).collect()}
    assert [proj[i].predicted_sentiment for i in range(7)] == [2, 1, 7, None, None, None, 0]
    assert proj[6].text_input is None and 7 not in proj
    records, bad = messages.prediction_records(df)
    rec = {r.offset: r for r in records.collect()}
    assert [rec[i].sentiment for i in range(7)] == ["positive", "neutral", "unknown", "unknown",
                                                   "unknown", "unknown", "negative"]
    assert rec[0].filtered_words == ["x", ""] and rec[2].filtered_words == [] and rec[5].filtered_words == []
    assert rec[0].reviewID == "A" and rec[0].timestamp is not None
    assert [r.offset for r in bad.collect()] == [7]


def test_publish_keeps_every_field(spark):
    rows = [(1, "A", "B", None, [1, 2], "body", float("nan"), None, 5, None, "web", True),
            (1, "A", "B", None, [1, 2], "body", float("nan"), None, 5, None, "web", True),
            (2, "C", "D", "Zoë", None, None, 4.0, "s", None, "01 2, 2024", None, None)]
    from revsense.schemas import REVIEW_RECORD
    out = messages.publish(spark.createDataFrame(rows, REVIEW_RECORD)).collect()
    assert len(out) == 3
    parsed = [json.loads(r.value) for r in out]
    assert all(set(p) == set(REVIEW_RECORD.fieldNames()) for p in parsed)
    assert parsed[0]["overall"] is None and parsed[0]["helpful"] == [1, 2] and parsed[0]["verified"] is True
    assert parsed[2]["reviewerName"] == "Zoë" and parsed[2]["overall"] == 4.0


def test_quarantine_summary_matches_strict_parser(spark, sf01):
    import datetime as dt
    from collections import Counter
    path = os.path.join(sf01, "raw_messages.parquet")
    rows = pq.read_table(path).to_pylist()
    per_day = Counter(r["timestamp"].astimezone(dt.timezone.utc).date() for r in rows)
    want = Counter((r["timestamp"].astimezone(dt.timezone.utc).date(), strict_reason(r["value"]))
                   for r in rows if strict_reason(r["value"]) is not None)
    df = spark.read.schema(BROKER_RECORD).parquet(path)
    got = {(r.day, r.reason): (r.messages, r.share) for r in messages.quarantine_summary(df).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for (day, _), (n, share) in got.items():
        assert abs(share - n / per_day[day]) < 1e-12


def test_published_messages_parse_back_to_the_rows(spark, sf01):
    import math
    from collections import Counter
    from revsense.plans.streams import publish_review_file
    from revsense.schemas import REVIEW_RECORD
    rows = pq.read_table(os.path.join(sf01, "review_records.parquet")).to_pylist()
    got = [json.loads(r.value) for r in publish_review_file(spark, sf01).collect()]
    assert len(got) == len(rows)

    def key(obj):
        return tuple((name, None if isinstance(v, float) and math.isnan(v) else
                      (tuple(v) if isinstance(v, list) else v))
                     for name, v in sorted(obj.items()))
    assert all(set(g) == set(REVIEW_RECORD.fieldNames()) for g in got)
    assert Counter(key(g) for g in got) == Counter(key(r) for r in rows)


def test_long_strings_and_repeated_keys_are_judged(spark):
    values = ['"' + "x" * 200_000 + '"', '{"asin":"a","asin":"b"}', '"a" "b"']
    df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary")
    got = dict(df.select("i", rejection_reason(F.col("value"))).collect())
    assert got == {0: "not_object", 1: None, 2: "not_json"}
    parsed = df.where("i = 1").select(F.variant_get(parse_message(F.col("value")), "$.asin", "string"))
    assert parsed.first()[0] == "b"
