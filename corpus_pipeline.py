"""From raw documents to clean token sequences for language-model training.

Each stage is a function of ``(spark, docs, sf_dir)`` that works on what its
predecessor kept; ``sf_dir`` is the folder of the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.corpus import read_corpus
from revsense.llm.decontamination import drop_leaks
from revsense.llm.near_duplicates import drop_near_duplicates
from revsense.llm.personal_data import mask_personal_data
from revsense.llm.pieces import encode_documents, read_model
from revsense.llm.toxicity import drop_toxic, fit_toxicity
from revsense.session import materialize, work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return drop_toxic(docs, fit_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into token ids."""
    return encode_documents(docs, read_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read_corpus(spark, sf_dir, "documents")
    folder = work_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
