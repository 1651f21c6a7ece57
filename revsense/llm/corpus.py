"""Small helpers that the corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.session import materialize, work_dir

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def number_rows(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``row`` with a number ``key`` of its own, as a doc_id can be null or repeat.

    The rows are written, because the numbers would change if they were computed again.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), work_dir(docs.sparkSession, "rows"))


def hash_text(text: Column) -> Column:
    """A 128-bit hash that tells texts apart; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.concat(F.hex(F.xxhash64(text)), F.hex(F.xxhash64(F.lit(1), text)))


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs without blanks; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that lengths and all other characters stay."""
    return F.translate(text, UPPER, LOWER)


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of the text are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def buckets_for(rows: int, per_bucket: int = 50_000) -> int:
    """A bucket count that keeps buckets near ``per_bucket`` rows as the table grows."""
    return max(16, math.ceil(rows / per_bucket))
