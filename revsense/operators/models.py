"""Sentiment classifiers as Spark ML pipelines.

A fitted model is one ``PipelineModel``: tokenizer, stop-word remover, a
count vectoriser over a fixed vocabulary, IDF, the classifier, and an
index-to-label stage. The classifier works on frequency-ranked label
indices; the last stage maps every prediction back to the label it stands
for, so a saved model carries its vocabulary and label mapping and never
swaps class names when class frequencies change.

The vocabulary is fitted with :func:`revsense.operators.features.fit_vocabulary`
(ties broken by term) rather than ``CountVectorizer.fit``, so it does not
depend on partitioning. Only the vocabulary (at most ``vocab_size`` terms)
and the label list reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import IDF, CountVectorizerModel, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import LABEL_NAMES
from revsense.functions.tokens import stop_word_remover, tokenizer
from revsense.operators.features import (
    DEFAULT_MIN_DF, DEFAULT_VOCAB_SIZE, corpus_term_statistics, fit_vocabulary,
)
from revsense.sources.versions import read_pointer, switch_pointer

FEATURES = "features"
LABEL_INDEX = "label_index"
PREDICTED_LABEL = "predicted_label"


def logistic_regression(max_iter: int = 100, reg_param: float = 0.01,
                        elastic_net: float = 0.0) -> LogisticRegression:
    """Multinomial logistic regression with an L2 penalty."""
    return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL_INDEX, maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=elastic_net,
                              family="multinomial")


def naive_bayes(smoothing: float = 2.5) -> NaiveBayes:
    """Multinomial naive Bayes on TF-IDF weights."""
    return NaiveBayes(featuresCol=FEATURES, labelCol=LABEL_INDEX, smoothing=smoothing,
                      modelType="multinomial")


def random_forest(num_trees: int = 70, max_depth: int = 10, seed: int = 42) -> RandomForestClassifier:
    """Random forest; the larger served preset is 90 trees of depth 20."""
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL_INDEX, numTrees=num_trees,
                                  maxDepth=max_depth, seed=seed)


CLASSIFIERS = {
    "logistic_regression": logistic_regression,
    "naive_bayes": naive_bayes,
    "random_forest": random_forest,
    "random_forest_large": lambda: random_forest(num_trees=90, max_depth=20),
}


def model_vocabulary(train: DataFrame, size: int = DEFAULT_VOCAB_SIZE,
                     min_df: int = DEFAULT_MIN_DF) -> list[str]:
    """Vocabulary of the training texts, one document per distinct review."""
    tokens = stop_word_remover("words", "filtered").transform(
        tokenizer("text", "words").transform(train.select("review_id", "text").distinct()))
    vocab = fit_vocabulary(None, size, min_df, stats=corpus_term_statistics(tokens))
    return [r["term"] for r in vocab.orderBy("term_index").select("term").collect()]


def fit_sentiment_model(train: DataFrame, classifier: str = "logistic_regression",
                        vocab_size: int = DEFAULT_VOCAB_SIZE, min_df: int = DEFAULT_MIN_DF,
                        **params) -> PipelineModel:
    """Fit the full text-to-label pipeline on rows of (review_id, text, label).

    Every row is one training example (balanced copies count again in the
    classifier); the vocabulary counts each review once.
    """
    if classifier not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {classifier!r}; choose from {sorted(CLASSIFIERS)}")
    vocabulary = model_vocabulary(train, vocab_size, min_df)
    if not vocabulary:
        raise ValueError("no term occurs in enough training documents to build a vocabulary")
    examples = train.select("text", F.col("label").cast("string").alias("label"))
    indexer = StringIndexer(inputCol="label", outputCol=LABEL_INDEX,
                            stringOrderType="frequencyDesc").fit(examples)
    stages = [
        tokenizer("text", "words"),
        stop_word_remover("words", "filtered"),
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="filtered", outputCol="rawFeatures"),
        IDF(inputCol="rawFeatures", outputCol=FEATURES),
        CLASSIFIERS[classifier](**params),
        IndexToString(inputCol="prediction", outputCol=PREDICTED_LABEL, labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def model_labels(model: PipelineModel) -> list[str]:
    """Label text of each class index, as stored in the model."""
    return list(model.stages[-1].getLabels())


def class_probabilities(model: PipelineModel, prob_col: str = "probability") -> dict[int, Column]:
    """Probability column of each label 0, 1, 2 (0 for a label the model never saw)."""
    labels = model_labels(model)
    arr = vector_to_array(F.col(prob_col))
    return {k: (arr[labels.index(str(k))] if str(k) in labels else F.lit(0.0))
            for k in LABEL_NAMES}


def predict(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Score rows: add ``prediction`` (label 0, 1 or 2 as int), the three class
    probabilities and the ``filtered`` tokens; other model columns are dropped.

    ``text_col`` must hold non-null model text. Scoring is a narrow,
    per-row transform: no shuffle, any partitioning.
    """
    internal = ["words", "filtered", "rawFeatures", FEATURES, "rawPrediction", "probability",
                "prediction", PREDICTED_LABEL]
    clash = [c for c in internal if c in df.columns]
    base = df.drop(*clash)
    if text_col != "text":
        base = base.withColumn("text", F.col(text_col))
    scored = model.transform(base)
    probs = class_probabilities(model)
    return scored.select(
        *base.columns, "filtered",
        F.col(PREDICTED_LABEL).cast("int").alias("prediction"),
        probs[0].alias("prob_negative"), probs[1].alias("prob_neutral"),
        probs[2].alias("prob_positive"))


def predict_in_full(model: PipelineModel, df: DataFrame, text_col: str = "text") -> DataFrame:
    """Score rows and keep what the model computes on the way.

    Adds the tokens ``words`` and ``filtered``, the sparse vectors
    ``rawFeatures`` (term counts) and ``features`` (TF-IDF weights), the class
    scores ``rawPrediction`` and ``probability`` in the order of the labels, and
    ``prediction``, the label as a number. Vectors have the JSON form of Spark
    ML. Columns of these names are replaced.
    """
    labels = model_labels(model)
    names = ["words", "filtered", "rawFeatures", FEATURES, "rawPrediction", "probability", "prediction"]
    base = df.drop(*names)
    scored = model.transform(base.select(F.struct("*").alias("_row"), F.col(text_col).alias("text")))

    def by_label(scores: str) -> Column:
        values = vector_to_array(F.col(scores))
        ordered = [values[labels.index(str(k))] if str(k) in labels else F.lit(0.0) for k in LABEL_NAMES]
        return F.struct(F.lit(1).alias("type"), F.array(*ordered).alias("values")).alias(scores)

    return scored.select("_row.*", *names[:4], by_label("rawPrediction"), by_label("probability"),
                         F.col(PREDICTED_LABEL).cast("double").alias("prediction"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str, spark=None) -> PipelineModel:
    """Load a saved pipeline, optionally through a given session."""
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)


def save_current(model: PipelineModel, store: str) -> str:
    """Add a model to a store and make it the current one, in one step for readers; returns its path."""
    spark = SparkSession.active()
    name = uuid.uuid4().hex
    path = save_model(model, f"{store}/models/{name}")
    switch_pointer(spark, store, name)
    return path


def load_current(store: str) -> PipelineModel:
    """The current model of a store; scoring jobs read it when they start."""
    name = read_pointer(SparkSession.active(), store)
    if name is None:
        raise FileNotFoundError(f"no model has been saved to {store}")
    return load_model(f"{store}/models/{name}")
