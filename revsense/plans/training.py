"""Feature, training, scoring and evaluation jobs.

Training follows one recipe for every classifier: the stratified split of
the review dump (seed 42), class balancing on the training side only, model
text built from the cleaned headline and body, a vocabulary of at most
10,000 terms found in two or more training reviews, TF-IDF features, and
the classifier. The validation side is scored and evaluated; it is never
seen in training.

A fitted model is cached per application, table folder and settings, and the
written split per application, table folder and seed, so that the other
classifiers and the scoring and round-trip jobs of one application reuse
them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.functions.labels import rating_to_label as label_of_rating
from revsense.functions.text import model_text
from revsense.operators import evaluation, features, models, prepare, sampling
from revsense.session import materialize, work_dir
from revsense.sources.tables import read_table

# Rows of the balanced set up to which it is broadcast to the training-text join.
BROADCAST_BALANCED_LIMIT = 2_000_000
# Balanced training rows per partition while a classifier is fitted: tree
# ensembles build levels in parallel across partitions, while the linear and
# naive Bayes optimisers pay a task per partition on every pass.
TRAINING_ROWS_PER_PARTITION = {"tree": 2_000, "other": 20_000}

RESULT_COLUMNS = ["review_id", "label", "prediction", "prob_negative", "prob_neutral", "prob_positive"]


@dataclass
class TrainedModel:
    """A fitted pipeline, where it was saved, its scored validation reviews
    and the written split it was trained on."""
    classifier: str
    model: PipelineModel
    path: str
    validation: DataFrame
    sets_path: str


_TRAINED: dict[tuple, TrainedModel] = {}


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_records")


def _table_state(spark: SparkSession, tables_dir: str) -> tuple:
    """How many files the review table has and a checksum of their paths, sizes and times of change: equal as long as the table is."""
    files = _reviews(spark, tables_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first())


def training_sets(spark: SparkSession, tables_dir: str, seed: int, out_dir: str) -> DataFrame:
    """Train and validation keys of the stratified split, written to shared storage.

    One row per train or validation review with its label; validation rows
    also carry their model text, since all of them are scored. Training text
    is not written: balancing keeps at most three times ``target`` training
    reviews, and :func:`balanced_training_rows` fetches just those. The split
    moves only four columns through its shuffles.
    """
    reviews = _reviews(spark, tables_dir).select("review_id", "overall", "summary", "reviewText")
    split = prepare.stratified_split(reviews, seed).filter(F.col("split").isin("train", "validation"))
    text = F.when(F.col("split") == "validation", model_text("summary", "reviewText"))
    return materialize(split.select("review_id", "split", label_of_rating("overall").alias("label"),
                                    text.alias("text")), f"{out_dir}/prepared")


_SETS: dict[tuple, str] = {}


def shared_training_sets(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    """The split of one table folder and seed, written once per application and
    shared by every classifier trained on it."""
    key = (spark.sparkContext.applicationId, _table_state(spark, tables_dir), seed)
    if key not in _SETS:
        out_dir = work_dir(spark, "training-sets")
        training_sets(spark, tables_dir, seed, out_dir)
        _SETS[key] = f"{out_dir}/prepared"
    return spark.read.parquet(_SETS[key])


def balanced_training_rows(reviews: DataFrame, train: DataFrame, target: int, seed: int) -> DataFrame:
    """Balanced training examples with their model text; copies are separate rows.

    The chosen keys (at most three times ``target``) are broadcast against a
    scan of the review table, so the text of only those reviews is read into
    the job.
    """
    chosen = sampling.balance_classes(train.select("review_id", "label"), target, seed) \
        .select("review_id", "label", "copy")
    side = F.broadcast(chosen) if 3 * target <= BROADCAST_BALANCED_LIMIT else chosen
    keys = chosen.select("review_id").distinct()
    keys = F.broadcast(keys) if 3 * target <= BROADCAST_BALANCED_LIMIT else keys
    texts = prepare.distinct_reviews(
        reviews.select("review_id", "summary", "reviewText").join(keys, "review_id", "left_semi"))
    texts = texts.select("review_id", model_text("summary", "reviewText").alias("text"))
    return texts.join(side, "review_id").select("review_id", "label", "text")


def training_examples(spark: SparkSession, tables_dir: str, train: DataFrame, classifier: str, seed: int, target: int) -> DataFrame:
    """The balanced examples of ``train``, laid out for a classifier and the same on every run.

    There are at most 3 x target of them.
    """
    per_part = TRAINING_ROWS_PER_PARTITION["tree" if classifier.startswith("random_forest") else "other"]
    return balanced_training_rows(_reviews(spark, tables_dir), train, target, seed) \
        .repartition(max(1, -(-3 * target // per_part)), "review_id") \
        .sortWithinPartitions("review_id", "label")


def train_sentiment_model(spark: SparkSession, tables_dir: str,
                          classifier: str = "logistic_regression", seed: int = 42,
                          target: int = 1500, vocab_size: int = features.DEFAULT_VOCAB_SIZE,
                          min_df: int = features.DEFAULT_MIN_DF) -> TrainedModel:
    """Fit, save and validate one classifier; writes model, scores and metrics.

    Under the run folder: ``model`` (the pipeline with vocabulary and label
    mapping), ``validation`` (scored validation reviews), ``holdout``,
    ``classification_report`` and ``confusion_matrix``.
    """
    key = (spark.sparkContext.applicationId, _table_state(spark, tables_dir), classifier, seed, target, vocab_size, min_df)
    if key in _TRAINED:
        return _TRAINED[key]
    out_dir = work_dir(spark, f"train-{classifier}")
    sets = shared_training_sets(spark, tables_dir, seed)
    train = sets.filter(F.col("split") == "train")
    examples = training_examples(spark, tables_dir, train, classifier, seed, target).persist()
    try:
        model = models.fit_sentiment_model(examples, classifier, vocab_size, min_df)
    finally:
        examples.unpersist()
    path = models.save_model(model, f"{out_dir}/model")
    scored = models.predict(model, sets.filter(F.col("split") == "validation")).select(*RESULT_COLUMNS)
    scored.write.mode("overwrite").parquet(f"{out_dir}/validation")
    validation = spark.read.parquet(f"{out_dir}/validation")
    holdout = evaluation.as_holdout(validation, classifier)
    holdout.write.mode("overwrite").parquet(f"{out_dir}/holdout")
    evaluation.classification_report(holdout).write.mode("overwrite") \
        .parquet(f"{out_dir}/classification_report")
    evaluation.confusion_matrix(holdout).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    trained = TrainedModel(classifier, model, path, validation,
                           _SETS[(*key[:2], seed)])
    _TRAINED[key] = trained
    return trained


def train_logistic_regression(spark: SparkSession, tables_dir: str, seed: int = 42,
                              target: int = 1500) -> DataFrame:
    """Logistic regression (100 iterations, L2 0.01) scored on the validation set."""
    return train_sentiment_model(spark, tables_dir, "logistic_regression", seed, target).validation


def train_naive_bayes(spark: SparkSession, tables_dir: str, seed: int = 42,
                      target: int = 1500) -> DataFrame:
    """Multinomial naive Bayes (smoothing 2.5) scored on the validation set."""
    return train_sentiment_model(spark, tables_dir, "naive_bayes", seed, target).validation


def train_random_forest(spark: SparkSession, tables_dir: str, seed: int = 42,
                        target: int = 1500, large: bool = False) -> DataFrame:
    """Random forest (70 trees of depth 10, or 90 of depth 20) scored on the validation set."""
    name = "random_forest_large" if large else "random_forest"
    return train_sentiment_model(spark, tables_dir, name, seed, target).validation


def select_sentiment_model(spark: SparkSession, tables_dir: str, seed: int = 42, store: str | None = None) -> DataFrame:
    """Train the three models, save the best for serving, and measure it once on the test reviews.

    The model with the highest macro F1 on the validation reviews (ties: by
    name) becomes the current one of ``store``. Only then are the test reviews
    read, and only that model scores them. One row per model; test figures are
    null for the others.
    """
    store = store or work_dir(spark, "model-store")
    trained = {name: train_sentiment_model(spark, tables_dir, name, seed) for name in ("logistic_regression", "naive_bayes", "random_forest")}
    holdout = reduce(DataFrame.unionByName, [evaluation.as_holdout(t.validation, name) for name, t in trained.items()])
    # Three rows: one per model.
    ranked = evaluation.compare_models(holdout).select("model", "examples", "accuracy", "macro_f1", "rank").collect()
    best = next((r.model for r in ranked if r["rank"] == 1), None)
    test = prepare.stratified_split(_reviews(spark, tables_dir).select("review_id", "overall", "summary", "reviewText"), seed) \
        .filter(F.col("split") == "test") \
        .select("review_id", label_of_rating("overall").alias("label"), model_text("summary", "reviewText").alias("text"))
    tested = None
    if best:
        models.save_current(trained[best].model, store)
        scored = models.predict(models.load_current(store), test)
        tested = evaluation.compare_models(evaluation.as_holdout(scored, best)).first()
    rows = [(r.model, r.examples, r.accuracy, r.macro_f1, r.model == best, tested.examples if tested else 0,
             *((tested.accuracy, tested.macro_f1) if tested and r.model == best else (None, None))) for r in ranked]
    return spark.createDataFrame(rows, "model string, validation_reviews long, accuracy double, macro_f1 double, selected boolean, "
                                       "test_reviews long, test_accuracy double, test_macro_f1 double")


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every distinct review of the dump with the logistic-regression model.

    Incomplete reviews are scored too (null parts count as empty text). The
    transform is narrow, so it scales with the number of input partitions.
    """
    trained = train_sentiment_model(spark, tables_dir)
    docs = prepare.distinct_reviews(
        _reviews(spark, tables_dir).select("review_id", "summary", "reviewText"))
    docs = docs.select("review_id", model_text("summary", "reviewText").alias("text"))
    return models.predict(trained.model, docs).select(
        "review_id", "prediction", "prob_negative", "prob_neutral", "prob_positive")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved logistic-regression model in a new session and compare.

    Both models score the same validation rows in one pass (no join): the
    first model's outputs are renamed before the reloaded one runs.
    """
    trained = train_sentiment_model(spark, tables_dir)
    other = spark.newSession()
    reloaded = models.load_model(trained.path, other)
    rows = other.read.parquet(trained.sets_path) \
        .filter(F.col("split") == "validation").select("review_id", "text")
    first = models.predict(trained.model, rows).select(
        "review_id", "text", F.col("prediction").alias("p1"),
        F.col("prob_negative").alias("a0"), F.col("prob_neutral").alias("a1"),
        F.col("prob_positive").alias("a2"))
    second = models.predict(reloaded, first)
    diff = F.greatest(*[F.abs(F.col(a) - F.col(b)) for a, b in
                        (("a0", "prob_negative"), ("a1", "prob_neutral"), ("a2", "prob_positive"))])
    return second.select("review_id", F.col("p1").alias("prediction"),
                         F.col("prediction").alias("prediction_reloaded"),
                         diff.alias("max_prob_diff"))


def validation_drift(spark: SparkSession, tables_dir: str, old: str = "random_forest",
                     new: str = "logistic_regression") -> DataFrame:
    """Share of validation reviews that a new model judges differently from the old one.

    Both models are read back from where training saved them, as a deployment
    would before it replaces one with the other.
    """
    before, after = (train_sentiment_model(spark, tables_dir, name) for name in (old, new))
    rows = spark.read.parquet(before.sets_path).filter(F.col("split") == "validation").select("label", "text")
    first = models.predict(models.load_model(before.path, spark), rows) \
        .select("label", "text", F.col("prediction").alias("before"))
    second = models.predict(models.load_model(after.path, spark), first)
    return evaluation.prediction_drift(second.select("label", "before", F.col("prediction").alias("after")))


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.documents(_reviews(spark, tables_dir))


def fit_vocabulary(spark: SparkSession, tables_dir: str, size: int = features.DEFAULT_VOCAB_SIZE,
                   min_df: int = features.DEFAULT_MIN_DF) -> DataFrame:
    """The most frequent terms found in at least two review documents."""
    stats = features.corpus_term_statistics(_documents(spark, tables_dir))
    return features.fit_vocabulary(None, size, min_df, stats=stats)


def _feature_tables(spark: SparkSession, tables_dir: str):
    """Documents and per-document term counts, written once for reuse.

    The vocabulary fit, the term-count join, the document count and the class
    sums all read these tables instead of tokenising the dump again.
    """
    run = work_dir(spark, "features")
    # The label table needs no tokens, so only the first write tokenises.
    docs = _documents(spark, tables_dir)
    doc_terms = materialize(features.document_terms(docs), f"{run}/doc_terms")
    labels = materialize(docs.select("review_id", "label"), f"{run}/documents")
    vocab = materialize(features.fit_vocabulary(doc_terms, features.DEFAULT_VOCAB_SIZE,
                                                features.DEFAULT_MIN_DF), f"{run}/vocabulary")
    return labels, doc_terms, vocab


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each vocabulary term in each review document."""
    _, doc_terms, vocab = _feature_tables(spark, tables_dir)
    return features.term_counts(doc_terms, vocab).select(
        "review_id", "term_index", "term", F.col("tf").cast("long"))


def _weights(spark: SparkSession, tables_dir: str):
    docs, doc_terms, vocab = _feature_tables(spark, tables_dir)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    weights = features.tf_idf(features.term_counts(doc_terms, vocab), n_docs)
    return docs, vocab, weights


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each review document."""
    return _weights(spark, tables_dir)[2].select("review_id", "term_index", "tfidf")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels numbered by frequency, with their names."""
    return features.index_labels(_documents(spark, tables_dir))


def naive_bayes_parameters(spark: SparkSession, tables_dir: str, smoothing: float = 2.5) -> DataFrame:
    """Closed-form naive Bayes log priors and per-term log probabilities."""
    docs, vocab, weights = _weights(spark, tables_dir)
    return features.naive_bayes_parameters(weights, vocab, docs, smoothing)


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holdout_scores")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out counts per model, true class and predicted class, zeros included."""
    return evaluation.confusion_matrix(_holdout(spark, tables_dir))


_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT model, example_id, label AS actual, CAST(prediction AS INTEGER) AS predicted
  FROM holdout_scores
  WHERE label IN (0, 1, 2) AND prediction IN (0.0, 1.0, 2.0)),
c AS (SELECT model, actual, predicted, count(*) AS n FROM p GROUP BY ALL)
"""

CONFUSION_MATRIX_SQL = _PAIRS_SQL + """
SELECT m.model, CAST(a.x AS INTEGER) AS actual, CAST(b.x AS INTEGER) AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT DISTINCT model FROM c) m
JOIN (VALUES (0), (1), (2)) a(x) ON true
JOIN (VALUES (0), (1), (2)) b(x) ON true
LEFT JOIN c ON c.model = m.model AND c.actual = a.x AND c.predicted = b.x
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and overall, per model."""
    return evaluation.classification_report(_holdout(spark, tables_dir))


_CLASS_METRICS_SQL = _PAIRS_SQL + """,
k AS (
  SELECT model, cls, sum(actual_n) AS support, sum(pred_n) AS predicted_n, sum(tp) AS tp FROM (
    SELECT model, actual AS cls, n AS actual_n, 0 AS pred_n, CASE WHEN actual = predicted THEN n ELSE 0 END AS tp FROM c
    UNION ALL
    SELECT model, predicted, 0, n, 0 FROM c) GROUP BY model, cls),
m AS (
  SELECT model, cls, support, tp,
         coalesce(tp::DOUBLE / nullif(predicted_n, 0), 0.0) AS p,
         coalesce(tp::DOUBLE / nullif(support, 0), 0.0) AS r
  FROM k),
f AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f1 FROM m),
s AS (
  SELECT model, sum(support) AS examples, sum(tp) AS correct,
         avg(p) AS mp, avg(r) AS mr, avg(f1) AS mf,
         coalesce(sum(p * support) / nullif(sum(support), 0), 0.0) AS wp,
         coalesce(sum(r * support) / nullif(sum(support), 0), 0.0) AS wr,
         coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0) AS wf,
         max(support) AS majority_n
  FROM f GROUP BY model)
"""

CLASSIFICATION_REPORT_SQL = _CLASS_METRICS_SQL + """
SELECT model, CASE cls WHEN 0 THEN 'negative' WHEN 1 THEN 'neutral' ELSE 'positive' END AS row,
       p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model, 'accuracy', NULL, NULL, coalesce(correct::DOUBLE / nullif(examples, 0), 0.0),
       CAST(examples AS BIGINT) FROM s
UNION ALL
SELECT model, 'macro avg', mp, mr, mf, CAST(examples AS BIGINT) FROM s
UNION ALL
SELECT model, 'weighted avg', wp, wr, wf, CAST(examples AS BIGINT) FROM s
"""


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models ranked by hold-out macro F1, with accuracy and majority-class rate."""
    return evaluation.compare_models(_holdout(spark, tables_dir))


COMPARE_MODELS_SQL = _CLASS_METRICS_SQL + """
SELECT model, CAST(examples AS BIGINT) AS examples,
       coalesce(correct::DOUBLE / nullif(examples, 0), 0.0) AS accuracy,
       mf AS macro_f1, wf AS weighted_f1,
       coalesce(majority_n::DOUBLE / nullif(examples, 0), 0.0) AS majority_rate,
       CAST(row_number() OVER (ORDER BY mf DESC, model) AS INTEGER) AS rank
FROM s
"""
