"""Stream queries on tables that are folders of several part files."""

import json
from datetime import datetime

import pytest

from revsense.plans import streams
from revsense.schemas import BROKER_RECORD, PREDICTION_RECORD, REVIEW_RECORD
from revsense.session import work_dir

# The rows each query returns for the tables below.
ROWS = {
    "enrich_review_stream": 8,
    "end_to_end_review_scoring": 8,
    "persist_prediction_stream": 8,
    "refresh_dashboard_reports": 6,
    "publish_scored_messages": 8,
    "rescore_prediction_history": 8,
    "streaming_daily_keyword_counts": 16,
    "streaming_daily_sentiment_counts": 8,
    "score_review_stream": 8,
    "timed_dashboard_refresh": 50,
}


@pytest.fixture(scope="module")
def tables(spark):
    """Reviews, messages and predictions made up for these tests, in two or more files a table."""
    texts = {1.0: "broke at once, bad sound", 3.0: "average strings, fair price", 5.0: "great guitar, lovely sound"}
    reviews = [(i, f"r{i}", f"p{i % 3}", "A. Writer", [0, 0], f"{text} {i % 7}", rating, "my view", 1_400_000_000 + i, "05 13, 2014", "web", True)
               for i, (rating, text) in enumerate(list(texts.items()) * 20)]
    topic = [(0, i, datetime(2024, 12, 1 + i), None, bytearray(json.dumps(
        {"reviewerID": f"r{i}", "asin": "p1", "reviewText": "great sound", "summary": "good", "overall": 5.0, "text": "great sound", "prediction": 2.0}).encode()))
        for i in range(8)]
    history = [(f"{i:024x}", f"r{i}", "p1", "A. Writer", "great sound", ["great", "sound"], "positive", datetime(2024, 12, 20 + i), "web", 5.0) for i in range(8)]
    folder = work_dir(spark, "t-folders")
    for name, rows, schema in (("review_records", reviews, REVIEW_RECORD), ("raw_messages", topic, BROKER_RECORD),
                               ("scored_messages", topic, BROKER_RECORD), ("prediction_store", history, PREDICTION_RECORD)):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", ROWS)
def test_stream_reads_all_files_of_a_table(spark, tables, name):
    assert getattr(streams, name)(spark, tables).count() == ROWS[name]
