"""What each term of a text adds to the scores of a linear sentiment model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.functions.labels import LABEL_NAMES
from revsense.functions.tokens import remove_stop_words, tokenize
from revsense.operators.features import document_terms
from revsense.operators.models import model_labels

WEIGHTS_SCHEMA = "term string, idf double, " + ", ".join(f"{name} double" for name in LABEL_NAMES.values())


def model_weights(model: PipelineModel) -> list[tuple]:
    """The terms of a logistic-regression pipeline with their inverse document frequency and a coefficient per sentiment.

    The last row, without a term, holds the constants. A sentiment that the
    model never saw has the constant minus infinity, which is a probability of 0.
    """
    counter, idf, classifier = model.stages[2:5]
    labels, rarity = model_labels(model), idf.idf.toArray()
    places = [labels.index(str(k)) if str(k) in labels else None for k in LABEL_NAMES]
    matrix, constants = classifier.coefficientMatrix.toArray(), classifier.interceptVector.toArray()
    terms = [(term, float(rarity[i]), *(0.0 if p is None else float(matrix[p, i]) for p in places))
             for i, term in enumerate(counter.vocabulary)]
    return [*terms, (None, 1.0, *(float("-inf") if p is None else float(constants[p]) for p in places))]


def term_contributions(model: PipelineModel, docs: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per document and model term in its ``text``, plus one with a null term for the constants.

    ``weight`` is the term's TF-IDF weight (1 for the constants); ``negative``,
    ``neutral`` and ``positive`` are what the row adds to each class score. The
    softmax of their sums gives the class probabilities. ``docs`` has one row per key, and no
    null text. The model's terms, as many as its vocabulary limit allows, meet the documents' terms in a join.
    """
    *terms, (_, _, *base) = model_weights(model)
    weights = docs.sparkSession.createDataFrame(terms, WEIGHTS_SCHEMA)
    tokens = remove_stop_words(tokenize(docs.select(key, "text"), "text", "words"), "words", "filtered")
    found = document_terms(tokens, key, carry=()).join(weights, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    constants = docs.select(key, F.lit(None).cast("string").alias("term"), F.lit(1.0).alias("weight"))
    names = list(LABEL_NAMES.values())
    return found.select(key, "term", "weight", *[(F.col("weight") * F.col(n)).alias(n) for n in names]).unionByName(
        constants.select("*", *[F.lit(b).alias(n) for n, b in zip(names, base, strict=True)]))
