import math
from collections import Counter

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from revsense.operators import evaluation, features, models


def docs_frame(spark, texts_by_label):
    """Made-up documents: (review_id, label, filtered tokens)."""
    rows = [(i, label, words) for i, (label, words) in enumerate(texts_by_label)]
    return spark.createDataFrame(rows, "review_id long, label int, filtered array<string>")


# Made-up token lists per document, with ties and the empty token.
DOCS = [
    (2, ["good", "good", "great", ""]), (2, ["good", "fine"]), (2, ["great", "zeta"]),
    (0, ["bad", "awful", "bad"]), (0, ["bad", "zeta", "alpha"]), (1, ["fine", "alpha", "ok"]),
    (1, ["ok", "", "beta"]),
]


def brute_vocab(docs, size, min_df):
    total, df = Counter(), Counter()
    for _, words in docs:
        total.update(words)
        df.update(set(words))
    eligible = [t for t in total if df[t] >= min_df]
    eligible.sort(key=lambda t: (-total[t], t.encode("utf-8")))
    return [(t, i, total[t], df[t]) for i, t in enumerate(eligible[:size])]


@pytest.mark.parametrize("size", [1, 3, 4, 100])
def test_fit_vocabulary_matches_brute_force(spark, size):
    d = docs_frame(spark, DOCS)
    got = features.fit_vocabulary(features.document_terms(d), size, 2).orderBy("term_index").collect()
    assert [tuple(r) for r in got] == brute_vocab(DOCS, size, 2)


def test_term_counts_and_tfidf(spark):
    d = docs_frame(spark, DOCS)
    terms = features.document_terms(d)
    vocab = features.fit_vocabulary(terms, 100, 2)
    weights = features.tf_idf(features.term_counts(terms, vocab), len(DOCS)).collect()
    vocab_rows = {r.term: r for r in vocab.collect()}
    for r in weights:
        words = DOCS[r.review_id][1]
        assert r.tf == words.count(r.term)
        expected = r.tf * math.log((len(DOCS) + 1) / (vocab_rows[r.term].doc_count + 1))
        assert r.tfidf == pytest.approx(expected, abs=1e-12)


def test_naive_bayes_closed_form_matches_spark_ml(spark):
    d = docs_frame(spark, DOCS)
    terms = features.document_terms(d)
    vocab = features.fit_vocabulary(terms, 100, 2)
    weights = features.tf_idf(features.term_counts(terms, vocab), len(DOCS))
    params = {(r.label, r.term_index): r.log_prob
              for r in features.naive_bayes_parameters(weights, vocab, d, 2.5).collect()}
    v = vocab.count()
    labels = sorted({label for label, _ in DOCS})
    per_doc = {}
    for r in weights.collect():
        per_doc.setdefault(r.review_id, {})[r.term_index] = r.tfidf
    rows = [(float(labels.index(label)), Vectors.sparse(v, sorted(per_doc.get(i, {}).items())))
            for i, (label, _) in enumerate(DOCS)]
    nb = NaiveBayes(smoothing=2.5, modelType="multinomial").fit(
        spark.createDataFrame(rows, ["label", "features"]))
    for k, label in enumerate(labels):
        assert params[(label, None)] == pytest.approx(nb.pi[k], abs=1e-12)
        for t in range(v):
            assert params[(label, t)] == pytest.approx(nb.theta[k, t], abs=1e-12)


def test_index_labels_orders_by_frequency(spark):
    d = docs_frame(spark, [(2, ["a"])] * 3 + [(0, ["b"])] + [(1, ["c"])])
    got = [tuple(r) for r in features.index_labels(d).orderBy("label_index").collect()]
    assert got == [(2, 3, 0.0, "positive"), (0, 1, 1.0, "negative"), (1, 1, 2.0, "neutral")]


def holdout(spark, rows):
    return spark.createDataFrame(rows, "model string, example_id long, label int, prediction double, "
                                       "probability array<double>")


def example_holdout(spark):
    true = [0, 0, 1, 2, 2, 2]
    pred = [0, 2, 2, 2, 2, 0]
    rows = [("m", i, t, float(p), [0.2, 0.3, 0.5]) for i, (t, p) in enumerate(zip(true, pred))]
    rows.append(rows[0])                       # an exact copy counts once
    rows.append(("m", 99, 7, 1.0, [1.0, 0.0, 0.0]))   # unknown class, ignored
    return holdout(spark, rows)


def test_confusion_matrix_example(spark):
    got = {(r.actual, r.predicted): r["count"] for r in evaluation.confusion_matrix(example_holdout(spark)).collect()}
    assert len(got) == 9
    assert got == {(0, 0): 1, (0, 1): 0, (0, 2): 1, (1, 0): 0, (1, 1): 0, (1, 2): 1,
                   (2, 0): 1, (2, 1): 0, (2, 2): 2}


def test_classification_report_example(spark):
    rows = {r.row: r for r in evaluation.classification_report(example_holdout(spark)).collect()}
    assert rows["accuracy"].f1 == pytest.approx(0.5) and rows["accuracy"].support == 6
    assert rows["accuracy"].precision is None
    assert rows["negative"].f1 == pytest.approx(0.5)
    assert rows["neutral"].f1 == 0 and rows["neutral"].support == 1
    assert rows["positive"].f1 == pytest.approx(4 / 7)
    assert rows["macro avg"].f1 == pytest.approx((0.5 + 0 + 4 / 7) / 3)
    assert rows["weighted avg"].f1 == pytest.approx((0.5 * 2 + 0 + 4 / 7 * 3) / 6)


def test_compare_models_ranks_by_macro_f1(spark):
    rows = [("a", i, t, float(t), [1.0, 0.0, 0.0]) for i, t in enumerate([0, 1, 2, 2])]
    rows += [("b", i, t, 2.0, [0.0, 0.0, 1.0]) for i, t in enumerate([0, 1, 2, 2])]
    got = {r.model: r for r in evaluation.compare_models(holdout(spark, rows)).collect()}
    assert got["a"].rank == 1 and got["b"].rank == 2
    assert got["a"].accuracy == 1.0 and got["b"].majority_rate == 0.5


def test_model_maps_indices_back_to_labels(spark, tmp_path):
    # Made-up training texts. Label 2 is the most frequent class, so its index
    # is 0; names must still be right.
    texts = [("superb lovely", 2)] * 30 + [("dreadful broken", 0)] * 10 + [("middling plain", 1)] * 5
    train = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(texts)],
                                  "review_id long, text string, label int")
    model = models.fit_sentiment_model(train, "logistic_regression", min_df=1)
    assert models.model_labels(model)[0] == "2"
    scored = models.predict(model, train).collect()
    assert all(r.prediction == r.label for r in scored)
    for r in scored:
        assert r.prob_negative + r.prob_neutral + r.prob_positive == pytest.approx(1.0, abs=1e-9)
        best = max((r.prob_negative, 0), (r.prob_neutral, 1), (r.prob_positive, 2))[1]
        assert best == r.prediction
    path = models.save_model(model, str(tmp_path / "model"))
    again = models.predict(models.load_model(path), train).collect()
    assert [(r.prediction, r.prob_positive) for r in again] == [(r.prediction, r.prob_positive) for r in scored]


def test_corpus_statistics_equal_per_document_statistics(spark):
    d = docs_frame(spark, DOCS)
    direct = sorted(tuple(r) for r in features.corpus_term_statistics(d).collect())
    via_docs = sorted(tuple(r) for r in features.term_statistics(features.document_terms(d)).collect())
    assert direct == via_docs


def test_drift_counts_changed_predictions_per_class(spark):
    from revsense.operators.evaluation import prediction_drift
    schema = "label int, before int, after int"
    scored = spark.createDataFrame([(0, 0, 0), (0, 0, 1), (0, 2, 1), (2, 2, 2)], schema)
    assert [tuple(r) for r in prediction_drift(scored).collect()] == [
        ("negative", 3, 2, 2 / 3), ("neutral", 0, 0, None), ("positive", 1, 0, 0.0), ("all", 4, 2, 0.5)]
    assert [r.share for r in prediction_drift(scored.limit(0)).collect()] == [None] * 4


def test_drift_of_saved_models(spark, sf01):
    from revsense.plans import training
    same = training.validation_drift(spark, sf01, "naive_bayes", "naive_bayes").collect()
    assert len(same) == 4 and all(r.changed == 0 for r in same)
    assert same[3].reviews == training.train_naive_bayes(spark, sf01).count() == sum(r.reviews for r in same[:3])
