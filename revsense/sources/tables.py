"""Reading the review tables and writing the prepared data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsense.schemas import REVIEW_RECORD, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The path from which a stream reads a table, be it one file or a folder of part files.

    A file source takes a plain path for a folder; only a pattern may also match a file.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a table folder with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so callers
    select and filter freely.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_reviews_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan a JSON Lines review export with the declared review schema.

    Unknown fields are ignored; a malformed line becomes a row of nulls.
    """
    return spark.read.schema(REVIEW_RECORD).json(path)


def read_inferred_json(spark: SparkSession, path: str,
                       sampling_ratio: float = 1.0) -> DataFrame:
    """Scan labelled review JSON, inferring the schema from the data.

    Inference is an extra pass over the input (or a sample of it with
    ``sampling_ratio`` below 1); prefer :func:`read_reviews_json` when the
    layout is known.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def write_splits(df: DataFrame, out_dir: str) -> None:
    """Overwrite the train, validation and test sets as JSON Lines.

    One sub-folder per value of ``split``; nulls are written as JSON null and
    text is written as UTF-8 without escaping non-ASCII characters.
    """
    (df.write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .partitionBy("split")
       .json(out_dir))


def read_splits(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """Read prepared sets written by :func:`write_splits` with a declared schema."""
    return spark.read.schema(schema).json(out_dir)
