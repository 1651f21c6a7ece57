import math
from collections import Counter, defaultdict

from revsense.operators import models, prepare
from revsense.plans import model_checks, training
from revsense.session import work_dir
from revsense.sources.tables import read_table


def test_contributions_add_up_to_the_class_probabilities(spark, sf01):
    sums, per_weight, seen = defaultdict(lambda: [0.0] * 3), {}, set()
    for r in model_checks.explain_predictions(spark, sf01).collect():
        assert (r.review_id, r.term) not in seen
        seen.add((r.review_id, r.term))
        parts = (r.negative, r.neutral, r.positive)
        sums[r.review_id] = [a + b for a, b in zip(sums[r.review_id], parts)]
        if r.weight:
            first = per_weight.setdefault(r.term, [p / r.weight for p in parts])
            assert all(math.isclose(a, p / r.weight, rel_tol=1e-9, abs_tol=1e-12) for a, p in zip(first, parts))
    scored = training.predict_sentiment(spark, sf01).collect()
    assert len(scored) == len(sums)
    for r in scored:
        shares = [math.exp(s) for s in sums[r.review_id]]
        for share, want in zip(shares, (r.prob_negative, r.prob_neutral, r.prob_positive)):
            assert abs(share / sum(shares) - want) < 1e-6


def test_every_rating_is_questioned_by_a_model_that_has_not_seen_it(spark, sf01):
    rows = model_checks.find_contradictory_ratings(spark, sf01, folds=2).collect()
    want = {r.review_id: r.label for r in prepare.eligible_reviews(
        read_table(spark, sf01, "review_records").select("review_id", "overall", "reviewText")).collect()}
    assert {r.review_id: r.label for r in rows} == want and len(rows) == len(want)
    sizes = Counter(r.fold for r in rows)
    assert set(sizes) == {1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    for r in rows:
        assert r.contradicts == (r.label != r.prediction)
        assert r.label_probability <= 0.5 + 1e-9 if r.contradicts else r.label_probability >= 1 / 3 - 1e-9
    # Held-out accuracy: far better than the third that guessing gives in each class.
    recall = [sum(not r.contradicts for r in rows if r.label == k) / sum(r.label == k for r in rows) for k in (0, 1, 2)]
    assert sum(recall) / 3 > 0.45


def test_the_best_setting_is_refitted_and_saved(spark, sf01):
    store = work_dir(spark, "t-tuned")
    rows = model_checks.tune_sentiment_model(spark, sf01, penalties=(0.01,), vocabulary_limits=(50, 1_000), folds=2, store=store).collect()
    assert [(r.l2_penalty, r.vocabulary_limit) for r in rows] == [(0.01, 50), (0.01, 1_000)]
    train = prepare.stratified_split(read_table(spark, sf01, "review_records").select("review_id", "overall", "reviewText")).filter("split = 'train'")
    assert {r.reviews for r in rows} == {train.count()}
    best, = [r for r in rows if r.selected]
    assert best.macro_f1 == max(r.macro_f1 for r in rows) and all(r.lowest_f1 <= r.macro_f1 for r in rows)
    saved = models.load_current(store)
    assert len(saved.stages[2].vocabulary) == best.vocabulary_limit
    assert saved.stages[4].getRegParam() == best.l2_penalty
