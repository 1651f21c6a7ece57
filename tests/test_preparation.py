import pytest

from revsense.plans import preparation as plans

CASES = [
    (plans.drop_incomplete_reviews, plans.DROP_INCOMPLETE_REVIEWS_SQL),
    (plans.rating_to_label, plans.RATING_TO_LABEL_SQL),
    (plans.compose_review_text, plans.COMPOSE_REVIEW_TEXT_SQL),
    (plans.clean_review_text, plans.CLEAN_REVIEW_TEXT_SQL),
    (plans.clean_review_text_markup_first, plans.CLEAN_REVIEW_TEXT_MARKUP_FIRST_SQL),
    (plans.normalize_review_text, plans.NORMALIZE_REVIEW_TEXT_SQL),
    (plans.strip_urls, plans.STRIP_URLS_SQL),
    (plans.strip_html_tags, plans.STRIP_HTML_TAGS_SQL),
    (plans.strip_digits, plans.STRIP_DIGITS_SQL),
    (plans.stage_row_counts, plans.STAGE_ROW_COUNTS_SQL),
    (plans.train_label_counts, plans.TRAIN_LABEL_COUNTS_SQL),
    (plans.class_distribution, plans.CLASS_DISTRIBUTION_SQL),
    (plans.avg_length_by_class, plans.AVG_LENGTH_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_preparation_matches_sql(spark, sf01, job, sql):
    from tests.compare import same_rows
    same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_preparation_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.compare import same_rows
    same_rows(job(spark, odd_dir), odd_dir, sql)
