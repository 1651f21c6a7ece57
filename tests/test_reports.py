import pytest

from revsense.plans import reports as plans

CASES = [
    (plans.sentiment_counts, plans.SENTIMENT_COUNTS_SQL),
    (plans.sentiment_over_time, plans.SENTIMENT_OVER_TIME_SQL),
    (plans.sentiment_by_source, plans.SENTIMENT_BY_SOURCE_SQL),
    (plans.overview_stats, plans.OVERVIEW_STATS_SQL),
    (plans.sentiment_shares, plans.SENTIMENT_SHARES_SQL),
    (plans.sentiment_distribution, plans.SENTIMENT_DISTRIBUTION_SQL),
    (plans.trend_matrix, plans.TREND_MATRIX_SQL),
    (plans.source_matrix, plans.SOURCE_MATRIX_SQL),
    (plans.recent_reviews, plans.RECENT_REVIEWS_SQL),
    (plans.review_feed, plans.REVIEW_FEED_SQL),
    (plans.top_keywords, plans.TOP_KEYWORDS_SQL),
    (plans.top_keywords_by_sentiment, plans.TOP_KEYWORDS_BY_SENTIMENT_SQL),
    (plans.explode_keywords, plans.EXPLODE_KEYWORDS_SQL),
    (plans.time_bucket, plans.TIME_BUCKET_SQL),
    (plans.bucket_label, plans.BUCKET_LABEL_SQL),
    (plans.sentiment_by_product, plans.SENTIMENT_BY_PRODUCT_SQL),
    (plans.product_sentiment_trend, plans.PRODUCT_SENTIMENT_TREND_SQL),
    (plans.prediction_accuracy_over_time, plans.PREDICTION_ACCURACY_OVER_TIME_SQL),
    (plans.deduplicate_prediction_history, plans.DEDUPLICATE_PREDICTION_HISTORY_SQL),
    (plans.keyword_lift_by_sentiment, plans.KEYWORD_LIFT_BY_SENTIMENT_SQL),
    (plans.product_negative_alerts, plans.PRODUCT_NEGATIVE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf01, job, sql):
    from tests.compare import same_rows
    same_rows(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    from tests.compare import same_rows
    same_rows(job(spark, odd_dir), odd_dir, sql)
