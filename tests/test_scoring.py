from pyspark.sql import functions as F

from revsense.functions.text import model_text
from revsense.operators import messages, models, prepare
from revsense.plans import streams, training
from revsense.sources.tables import read_table


def test_stream_predictions_equal_batch_predictions(spark, sf01):
    trained = training.train_sentiment_model(spark, sf01)
    streamed = streams.score_review_stream(spark, sf01)
    accepted, _ = messages.enrich(read_table(spark, sf01, "raw_messages"))
    batch = models.predict(trained.model, accepted.withColumn(
        "_mt", model_text("summary", "reviewText")), text_col="_mt")
    joined = streamed.alias("s").join(batch.alias("b"), ["partition", "offset"])
    assert joined.count() == streamed.count() == accepted.count()
    assert joined.filter(F.col("s.prediction") != F.col("b.prediction")).count() == 0
    assert joined.filter(F.col("s.filtered") != F.col("b.filtered")).count() == 0


def test_end_to_end_sentiment_equals_batch_prediction(spark, sf01):
    trained = training.train_sentiment_model(spark, sf01)
    stored = streams.end_to_end_review_scoring(spark, sf01)
    accepted, _ = messages.enrich(read_table(spark, sf01, "raw_messages"))
    batch = models.predict(trained.model, accepted.withColumn(
        "_mt", model_text("summary", "reviewText")), text_col="_mt")
    names = F.element_at(F.array(F.lit("negative"), F.lit("neutral"), F.lit("positive")),
                         F.col("prediction") + 1)
    want = batch.select("partition", "offset", names.alias("sentiment"))
    got = stored.select("partition", "offset", "sentiment")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert stored.filter(F.col("sentiment") == "unknown").count() == 0


def test_batch_scoring_does_not_depend_on_partitioning(spark, sf01):
    trained = training.train_sentiment_model(spark, sf01)
    reviews = read_table(spark, sf01, "review_records")
    docs = prepare.distinct_reviews(reviews.select("review_id", "summary", "reviewText")) \
        .select("review_id", model_text("summary", "reviewText").alias("text"))
    a = models.predict(trained.model, docs).drop("filtered")
    b = models.predict(trained.model, docs.repartition(13)).drop("filtered")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    job = training.predict_sentiment(spark, sf01)
    assert job.count() == reviews.select("review_id").distinct().count()
    assert job.filter(F.abs(F.col("prob_negative") + F.col("prob_neutral") + F.col("prob_positive") - 1)
                      > 1e-9).count() == 0
    best = F.greatest("prob_negative", "prob_neutral", "prob_positive")
    chosen = F.element_at(F.array("prob_negative", "prob_neutral", "prob_positive"), F.col("prediction") + 1)
    assert job.filter(chosen < best).count() == 0


def test_no_review_is_on_both_sides_of_the_split(spark, sf01):
    trained = training.train_sentiment_model(spark, sf01)
    sets = spark.read.parquet(trained.sets_path)
    train_ids = sets.filter(F.col("split") == "train").select("review_id")
    validation_ids = trained.validation.select("review_id")
    assert train_ids.intersect(validation_ids).count() == 0
    assert validation_ids.distinct().count() == validation_ids.count()


def test_vocabulary_does_not_depend_on_partitioning(spark, sf01):
    from revsense.operators import features
    docs = features.documents(read_table(spark, sf01, "review_records"))
    one = features.fit_vocabulary(None, 500, 2, stats=features.corpus_term_statistics(docs.coalesce(1)))
    many = features.fit_vocabulary(None, 500, 2, stats=features.corpus_term_statistics(docs.repartition(17)))
    assert [tuple(r) for r in one.orderBy("term_index").collect()] == \
        [tuple(r) for r in many.orderBy("term_index").collect()]
