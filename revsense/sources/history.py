"""The stored prediction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsense.operators.messages import ACCEPTED
from revsense.schemas import PREDICTION_RECORD
from revsense.sources.versions import read_pointer

FILE_FORMATS = ("parquet", "orc", "json")


def read_history(spark: SparkSession, target: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a prediction history written by the stream jobs (or exported).

    File formats read with the declared record schema plus whatever the
    files add (``partition``, ``offset``, the ``ingest_date`` partition
    column); other formats, such as a document-store connector, take their
    own options and schema.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt in FILE_FORMATS:
        stored = spark.read.format(fmt).options(**options).load(target).schema
        extra = [f for f in stored.fields if f.name not in PREDICTION_RECORD.fieldNames()]
        reader = reader.schema(StructType(list(PREDICTION_RECORD.fields) + extra))
    history = reader.load(target)
    if "outcome" in history.columns:
        # The stream jobs keep rejected messages in partitions of their own.
        history = history.filter(F.col("outcome") == ACCEPTED).drop("outcome", "reason", "raw_value")
    return history


def read_current_history(spark: SparkSession, store: str) -> DataFrame:
    """The whole history that a store's pointer names."""
    name = read_pointer(spark, store)
    if name is None:
        raise FileNotFoundError(f"no history has been published to {store}")
    return read_history(spark, f"{store}/{name}")
