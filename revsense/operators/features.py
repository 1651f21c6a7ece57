"""Text features: documents, vocabulary, term counts, TF-IDF and label index.

A document is one distinct complete review; its terms are the tokens of its
model text without stop words (the empty token is a term). Fitting a
vocabulary needs no per-document shuffle: term and document counts come from
one aggregation by term with map-side partial sums. Per-document term counts
(for TF-IDF) combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsense.functions.labels import LABEL_NAMES
from revsense.functions.tokens import remove_stop_words, tokenize
from revsense.operators.prepare import eligible_reviews, review_model_text

DEFAULT_VOCAB_SIZE = 10_000
DEFAULT_MIN_DF = 2


def documents(reviews: DataFrame) -> DataFrame:
    """Distinct complete reviews with label, model text and filtered tokens."""
    docs = eligible_reviews(reviews.select("review_id", "overall", "summary", "reviewText"))
    return remove_stop_words(tokenize(review_model_text(docs), "text", "words"),
                             "words", "filtered") \
        .select("review_id", "label", "text", "filtered")


def document_terms(docs: DataFrame, doc_key: str = "review_id",
                   carry: tuple[str, ...] = ("label",)) -> DataFrame:
    """One row per (document, term) with its count ``tf`` in that document.

    A plain ``explode`` would make Spark filter on the size of the tokens
    below the deduplication, and tokenise every review twice.
    """
    return (docs.select(doc_key, *carry, F.explode_outer("filtered").alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy(doc_key, *carry, "term")
            .agg(F.count(F.lit(1)).alias("tf")))


def term_statistics(doc_terms: DataFrame) -> DataFrame:
    """Per term: total occurrences and number of documents containing it."""
    return doc_terms.groupBy("term").agg(F.sum("tf").cast("long").alias("total_count"),
                                         F.count(F.lit(1)).cast("long").alias("doc_count"))


def corpus_term_statistics(docs: DataFrame) -> DataFrame:
    """Per term: total occurrences and document count, straight from token arrays.

    Each document (one row) contributes one row per occurrence and one per
    distinct term, and a single aggregation by term with map-side partial
    sums counts both; no shuffle by document is needed. A hot term costs one
    partial row per task.
    """
    tagged = F.concat(
        F.transform("filtered", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"),
                                                   F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("filtered"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"),
                                                                     F.lit(1).alias("doc"))))
    return (docs.select(F.explode(tagged).alias("e"))
            .groupBy(F.col("e.term").alias("term"))
            .agg(F.sum("e.occ").cast("long").alias("total_count"),
                 F.sum("e.doc").cast("long").alias("doc_count")))


def fit_vocabulary(doc_terms: DataFrame, size: int = DEFAULT_VOCAB_SIZE,
                   min_df: int = DEFAULT_MIN_DF, stats: DataFrame | None = None) -> DataFrame:
    """The ``size`` most frequent terms found in at least ``min_df`` documents.

    Ranked by total occurrences descending, then term ascending in code-point
    order, so ties at the size cap are decided the same way on every run.
    The top-k is a distributed ``TakeOrderedAndProject``; only the kept
    terms (at most ``size``) are numbered in one task. Pass ``stats`` (from
    :func:`corpus_term_statistics`) instead of ``doc_terms`` to skip the
    per-document table.
    """
    if size <= 0:
        raise ValueError("size must be positive")
    top = ((stats if stats is not None else term_statistics(doc_terms))
           .filter(F.col("doc_count") >= min_df)
           .orderBy(F.desc("total_count"), F.asc("term"))
           .limit(size))
    order = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select("term", (F.row_number().over(order) - 1).cast("int").alias("term_index"),
                      "total_count", "doc_count")


def term_counts(doc_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per (document, vocabulary term): occurrences ``tf``; other terms ignored."""
    return doc_terms.join(vocabulary.select("term", "term_index", "doc_count"), "term")


def idf_weight(n_docs, doc_count):
    """ln((N + 1) / (df + 1)), Spark ML's smoothed inverse document frequency."""
    return F.log((n_docs + F.lit(1)) / (doc_count + F.lit(1)))


def tf_idf(counts: DataFrame, n_docs) -> DataFrame:
    """Weight each count by inverse document frequency; no normalisation."""
    return counts.withColumn("tfidf", F.col("tf") * idf_weight(n_docs, F.col("doc_count")))


def label_counts(docs: DataFrame) -> DataFrame:
    return docs.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("count"))


def index_labels(docs: DataFrame) -> DataFrame:
    """Number labels by frequency (ties: label text ascending) and name them.

    There are at most three labels, so the final numbering runs on a
    three-row table.
    """
    order = Window.orderBy(F.desc("count"), F.col("label").cast("string"))
    names = F.create_map(*[x for k, v in LABEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return (label_counts(docs)
            .select(F.col("label").cast("int"), "count",
                    (F.row_number().over(order) - 1).cast("double").alias("label_index"),
                    names[F.col("label")].alias("name")))


def naive_bayes_parameters(weights: DataFrame, vocabulary: DataFrame, docs: DataFrame,
                           smoothing: float = 2.5) -> DataFrame:
    """Closed-form multinomial naive Bayes on TF-IDF weights.

    ``weights`` has (label, term_index, tfidf) per document and term. For each
    label c present: a prior row ln((n_c + a) / (N + K a)) with a null
    term_index, and for every vocabulary term t the row
    ln((S_ct + a) / (S_c + V a)), where S_ct sums the weights of t over
    documents of class c (0 if none) and S_c sums S_ct over t.
    """
    a = float(smoothing)
    counts = label_counts(docs)
    n_total = counts.agg(F.sum("count")).scalar()
    k_labels = counts.agg(F.count(F.lit(1))).scalar()
    v_terms = vocabulary.agg(F.count(F.lit(1))).scalar()
    priors = counts.select(
        F.col("label").cast("int"), F.lit(None).cast("int").alias("term_index"),
        F.log((F.col("count") + a) / (n_total + k_labels * a)).alias("log_prob"))
    sums = weights.groupBy("label", "term_index").agg(F.sum("tfidf").alias("s_ct"))
    class_sums = sums.groupBy("label").agg(F.sum("s_ct").alias("s_c"))
    present = F.broadcast(counts.select("label"))
    grid = (vocabulary.select("term_index")
            .withColumn("label", F.explode(F.array(*[F.lit(k) for k in LABEL_NAMES])))
            .join(present, "label"))
    terms = (grid.join(sums, ["label", "term_index"], "left")
             .join(F.broadcast(class_sums), "label", "left")
             .select(F.col("label").cast("int"), "term_index",
                     F.log((F.coalesce(F.col("s_ct"), F.lit(0.0)) + a)
                           / (F.coalesce(F.col("s_c"), F.lit(0.0)) + v_terms * a))
                     .alias("log_prob")))
    return priors.unionByName(terms)
