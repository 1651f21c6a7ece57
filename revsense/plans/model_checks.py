"""Jobs that question and tune the sentiment model: explanations, doubtful ratings, settings."""

from __future__ import annotations

from functools import reduce
from statistics import mean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.text import model_text
from revsense.operators import evaluation, explain, models, prepare, sampling
from revsense.operators.features import DEFAULT_MIN_DF
from revsense.plans.training import train_sentiment_model, training_examples
from revsense.session import work_dir
from revsense.sources.tables import read_table

CLASSIFIER = "logistic_regression"


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_records").select("review_id", "overall", "summary", "reviewText")


def _written_folds(reviews: DataFrame, folds: int, seed: int) -> DataFrame:
    """Labelled reviews with their model text, one folder per fold, so that a fold is scored without reading the others."""
    path = work_dir(reviews.sparkSession, "folds")
    sampling.equal_folds(reviews, folds, seed).select("review_id", "label", "fold", model_text("summary", "reviewText").alias("text")) \
        .write.partitionBy("fold").parquet(path)
    return reviews.sparkSession.read.schema("review_id long, label int, text string, fold int").parquet(path)


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each word of each review pushed the model towards each sentiment."""
    docs = prepare.distinct_reviews(_reviews(spark, tables_dir).drop("overall")) \
        .select("review_id", model_text("summary", "reviewText").alias("text"))
    return explain.term_contributions(train_sentiment_model(spark, tables_dir).model, docs)


def find_contradictory_ratings(spark: SparkSession, tables_dir: str, seed: int = 42, folds: int = 5, target: int = 1500) -> DataFrame:
    """Compare each review's stars with what a model reads in its words.

    The reviews are divided into ``folds``; each is judged by a model trained on the other
    folds only, so no model has seen the rating that it questions.
    """
    reviews = _written_folds(prepare.eligible_reviews(_reviews(spark, tables_dir)), folds, seed)
    judged = []
    for fold in range(1, folds + 1):
        examples = training_examples(spark, tables_dir, reviews.filter(F.col("fold") != fold), CLASSIFIER, seed, target).persist()
        try:
            model = models.fit_sentiment_model(examples, CLASSIFIER)
        finally:
            examples.unpersist()
        judged.append(models.predict(model, reviews.filter(F.col("fold") == fold)))
    own = F.array("prob_negative", "prob_neutral", "prob_positive")[F.col("label")]
    return reduce(DataFrame.unionByName, judged).select(
        "review_id", "fold", "label", "prediction", own.alias("label_probability"), (F.col("prediction") != F.col("label")).alias("contradicts"))


def tune_sentiment_model(spark: SparkSession, tables_dir: str, penalties: tuple[float, ...] = (0.001, 0.01, 0.1),
                         vocabulary_limits: tuple[int, ...] = (1_000, 10_000), seed: int = 42, folds: int = 3,
                         target: int = 1500, store: str | None = None) -> DataFrame:
    """Choose the L2 penalty and vocabulary size by cross-validation over the training reviews.

    Every setting is fitted on the balanced examples of all folds but one and scores the whole
    remaining fold. The setting with the highest mean macro F1 (ties: larger penalty, then
    smaller vocabulary) is fitted again on all training reviews and becomes the current
    model of ``store``. Validation and test reviews are never read.
    """
    store = store or work_dir(spark, "tuned-model")
    train = prepare.stratified_split(_reviews(spark, tables_dir), seed).filter(F.col("split") == "train")
    reviews = _written_folds(train.withColumn("label", prepare.rating_to_label("overall")), folds, seed)
    settings = {f"{penalty} {limit}": (penalty, limit) for penalty in penalties for limit in vocabulary_limits}
    results = {name: [] for name in settings}
    for fold in range(1, folds + 1):
        examples = training_examples(spark, tables_dir, reviews.filter(F.col("fold") != fold), CLASSIFIER, seed, target).persist()
        try:
            fitted = {name: models.fit_sentiment_model(examples, CLASSIFIER, limit, DEFAULT_MIN_DF, reg_param=penalty)
                      for name, (penalty, limit) in settings.items()}
        finally:
            examples.unpersist()
        held_out = reviews.filter(F.col("fold") == fold)
        scored = [evaluation.as_holdout(models.predict(model, held_out), name) for name, model in fitted.items()]
        # One row per setting.
        for row in evaluation.compare_models(reduce(DataFrame.unionByName, scored)).collect():
            results[row.model].append(row)
    rows = [(*settings[name], sum(r.examples for r in found), mean(r.macro_f1 for r in found), min(r.macro_f1 for r in found))
            for name, found in results.items() if found]
    best = max(rows, key=lambda r: (r[3], r[0], -r[1]), default=None)
    if best:
        examples = training_examples(spark, tables_dir, reviews, CLASSIFIER, seed, target)
        models.save_current(models.fit_sentiment_model(examples, CLASSIFIER, best[1], DEFAULT_MIN_DF, reg_param=best[0]), store)
    return spark.createDataFrame([(*r, r is best) for r in rows],
                                 "l2_penalty double, vocabulary_limit int, reviews long, macro_f1 double, lowest_f1 double, selected boolean")
