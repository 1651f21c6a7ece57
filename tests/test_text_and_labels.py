import datetime as dt

import pytest
from pyspark.sql import functions as F

from revsense.functions import text as T
from revsense.functions.labels import label_name, rating_to_label
from revsense.functions.timefmt import bucket_label, display_time, time_bucket
from revsense.functions.tokens import english_stop_words, remove_stop_words, tokenize


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {type_}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


# Made-up review texts with the expected cleaning.
CLEAN = [
    ("Great!!! 5 stars", "great  stars"),
    ("10/10 Don't buy", "  don t buy"),
    ("see https://a.io/x", "see https a io x"),
    ("<b>Bold</b>", "b bold b"),
    ("Très_bien, mp3", "très_bien mp"),
    ("top 10", "top "),
    ("123", ""),
    ("emoji 😀 ok", "emoji ok"),
    ("ARABIC ٣ digits", "arabic  digits"),
    (None, None),
]


def test_clean_text(spark):
    assert one_col(spark, [a for a, _ in CLEAN], T.clean_text) == [b for _, b in CLEAN]


def test_clean_text_markup_first(spark):
    got = one_col(spark, ["<b>Bold</b>", "see https://a.io/x", "Great!!! 5 stars", "123", None],
                  lambda c: T.clean_text(c, strip_markup=True))
    assert got == ["bold", "see", "great  stars", "", None]


def test_normalize_text(spark):
    got = one_col(spark, ["Great!!! 5 stars", "  A\tB  ", "!!!"], T.normalize_text)
    assert got == ["great 5 stars", "a b", ""]


def test_strip_urls(spark):
    got = one_col(spark, ["see https://a.io/x now", "www.example.org/r?id=1", "HTTP://A.IO",
                          "a http://x.y b", "tab\twww.q.r\tend"], T.strip_urls)
    assert got == ["see  now", "", "HTTP://A.IO", "a  b", "tab\t\tend"]


def test_strip_html(spark):
    got = one_col(spark, ["<b>Bold</b>", "a <br /> b", "a < b", "<a\nb>", "x <a <b> y"], T.strip_html)
    assert got == ["Bold", "a  b", "a < b", "<a\nb>", "x  y"]


def test_strip_digits(spark):
    got = one_col(spark, ["top 10", "$19.99", "mp3", "x²", "٣٤ y"], T.strip_digits)
    assert got == ["top ", "$.", "mp", "x²", " y"]


def test_compose_text(spark):
    # Made-up headlines and bodies.
    df = spark.createDataFrame(
        [(0, "Good", "Works"), (1, None, "Works"), (2, "Good", None), (3, None, None), (4, "", "\t"),
         (5, " ", " "), (6, "", " ")], "i int, s string, b string")
    got = [r[0] for r in df.orderBy("i").select(T.compose_text("s", "b")).collect()]
    assert got == ["Good Works", " Works", "Good ", "empty_review", " \t", "empty_review", "  "]


def test_tokens(spark):
    texts = ["A  b", " a", "a  ", "", " ", "Not good!", "x y\u000bz"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    out = remove_stop_words(tokenize(df)).orderBy("i").collect()
    assert [r.words for r in out] == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["not", "good!"],
                                      ["x y", "z"]]
    assert [r.filtered for r in out] == [["", "b"], [""], [], [""], [], ["good!"], ["x y", "z"]]


def test_stop_word_list():
    words = english_stop_words()
    assert len(words) == 181
    assert {"no", "nor", "not", "don't", "it's", "would"} <= set(words)


def test_rating_to_label(spark):
    values = [1.0, 2.5, 3.0, 3.5, 5.0, 0.0, 10.0, float("nan"), None]
    assert one_col(spark, values, rating_to_label, "double") == [0, 0, 1, 2, 2, 0, 2, None, None]


def test_label_name(spark):
    values = [0.0, 1.0, 2.0, 7.0, None, 2.5, -0.0]
    assert one_col(spark, values, label_name, "double") == [
        "negative", "neutral", "positive", "unknown", "unknown", "unknown", "negative"]


def utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_buckets_are_utc_in_any_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = [utc(2023, 12, 30, 12), utc(2023, 12, 31, 23, 59), utc(2024, 1, 1, 0, 0),
                utc(2024, 1, 6, 5), utc(2024, 1, 7, 0, 30)]
        df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, ts timestamp")
        rows = df.orderBy("i").select(
            time_bucket(F.col("ts"), "week").alias("w"), time_bucket(F.col("ts"), "hour").alias("h"),
            time_bucket(F.col("ts"), "month").alias("m"), time_bucket(F.col("ts"), "bogus").alias("d"),
            bucket_label(F.col("ts"), "week").alias("wl"), bucket_label(F.col("ts"), "month").alias("ml"),
            bucket_label(F.col("ts"), "day").alias("dl")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.w for r in rows] == ["2023-52", "2023-53", "2024-00", "2024-00", "2024-01"]
    assert [r.h for r in rows] == ["2023-12-30-12", "2023-12-31-23", "2024-01-01-00", "2024-01-06-05",
                                   "2024-01-07-00"]
    assert [r.m for r in rows] == ["2023-12", "2023-12", "2024-01", "2024-01", "2024-01"]
    assert [r.d for r in rows] == ["2023-12-30", "2023-12-31", "2024-01-01", "2024-01-06", "2024-01-07"]
    assert [r.wl for r in rows] == ["Week 52, 2023", "Week 53, 2023", "Week 00, 2024", "Week 00, 2024",
                                    "Week 01, 2024"]
    assert [r.ml for r in rows] == ["Dec 2023", "Dec 2023", "Jan 2024", "Jan 2024", "Jan 2024"]
    assert [r.dl for r in rows] == ["Dec 30", "Dec 31", "Jan 1", "Jan 6", "Jan 7"]


def test_display_time(spark):
    times = [utc(2024, 12, 31, 23, 5), utc(2025, 1, 1, 0, 0), utc(2024, 7, 4, 12, 30), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(times)], "i int, ts timestamp")
    got = [r[0] for r in df.orderBy("i").select(display_time(F.col("ts"))).collect()]
    assert got == ["Dec 31, 2024 11:05 PM", "Jan 1, 2025 12:00 AM", "Jul 4, 2024 12:30 PM", None]


def test_week_numbers_match_python_strftime_for_a_decade(spark):
    start = dt.date(2015, 1, 1)
    days = [start + dt.timedelta(days=k) for k in range(0, 3653)]
    df = spark.createDataFrame([(utc(d.year, d.month, d.day, 6),) for d in days], "ts timestamp")
    got = [r[0] for r in df.select(time_bucket(F.col("ts"), "week")).collect()]
    assert got == [d.strftime("%Y-%U") for d in days]
