"""Scoring texts for toxicity by their highest-scoring passages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.corpus import read_corpus
from revsense.llm.word_hashes import IS_MARK, Words, hash_words, slices
from revsense.session import materialize, work_dir

#: At most this many labelled rows fit the model, chosen by a hash of doc_id.
TRAINING_ROWS = 500_000
#: Weight of the prior, as a share of the words of the smaller class.
PRIOR_SHARE = 0.1
MIN_DEVIATION = 4.0
MIN_ODDS = 2.0
#: A word also counts by its first bytes, so that unseen forms of a toxic word are known.
STEM_BYTES = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of toxic words and of any other word, and what their sums mean.

    ``scale`` and ``decay`` describe the best score that a clean text of n
    words reaches by chance: above x with probability
    ``1 - exp(-scale * n * exp(-decay * x))``. ``weights`` turn the evidence
    against chance into the probability of the label.
    """

    words: np.ndarray
    odds: np.ndarray
    other: float
    scale: float = 1.0
    decay: float = 1.0
    weights: tuple[float, float] = (-3.0, 1.0)


def best_segments(places: list[int], odds: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text, as (first word, end, score).

    ``places`` are the numbers of its toxic words, ``odds`` their scores; each
    word between costs ``other``. One pass: a new word starts a segment, and
    takes in earlier ones as long as the joined segment scores higher. Every
    segment remembers the nearest one before it that starts lower, so skipped
    segments are not looked at again.
    """
    found: list[tuple[int, int, float, float]] = []
    lower: list[int] = []
    total, last = 0.0, -1
    for place, gain in zip(places, odds, strict=True):
        total += (place - last - 1) * other
        begin, low = place, total
        total += gain
        last = place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = lower[j]
            if j < 0 or found[j][3] >= total:
                break
            begin, low = found[j][0], found[j][2]
            del found[j:], lower[j:]
        found.append((begin, place + 1, low, total))
        lower.append(j)
    return [(begin, end, high - low) for begin, end, low, high in found]


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a label 0 or 1; the label side is bounded, so the texts stay where they are."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / 1.1 / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, end, data, offsets in slices(batch.column(0)):
            found = hash_words(data, offsets, IS_MARK)
            words, at = np.unique(np.r_[found.hashes, found.beginnings(STEM_BYTES)], return_inverse=True)
            bad = np.bincount(at, np.tile(np.repeat(toxic[row:end], np.diff(found.firsts)), 2), len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(words)) - bad)],
                                             ["word", "bad", "good"])


def _word_odds(model: ToxicityModel, found: Words) -> np.ndarray:
    """The log-odds of each word or its stem, whichever is higher; 0 for all others."""
    odds = np.zeros(len(found.hashes))
    if len(model.words):
        for tokens in (found.hashes, found.beginnings(STEM_BYTES)):
            at = np.minimum(np.searchsorted(model.words, tokens), len(model.words) - 1)
            odds = np.maximum(odds, np.where(model.words[at] == tokens, model.odds[at], 0))
    return odds


def _evidence(model: ToxicityModel, batch: pa.Array) -> Iterator[tuple[float, int, list[str], float]]:
    """Per text: evidence against chance, words, its significant passages and the best score."""
    for _, _, data, offsets in slices(batch):
        found = hash_words(data, offsets, IS_MARK)
        starts, ends, firsts = found.starts, found.ends, found.firsts
        odds = _word_odds(model, found)
        hits = np.flatnonzero(odds)
        bounds = np.searchsorted(hits, firsts)
        for i in range(len(offsets) - 1):
            n = int(firsts[i + 1] - firsts[i])
            own = hits[bounds[i]:bounds[i + 1]]
            if not len(own):
                yield 0.0, n, [], 0.0
                continue
            segments = best_segments((own - firsts[i]).tolist(), odds[own].tolist(), model.other)
            chance = [np.log(model.scale * n) - model.decay * s for _, _, s in segments]
            # log of 1 - exp(-e**c), which is c itself once the chance is small
            against = [-c if c < -30 else -np.log(-np.expm1(-np.exp(c))) for c in chance]
            passages = [bytes(data[starts[firsts[i] + a]:ends[firsts[i] + b - 1]]).decode("utf-8", "replace")
                        for (a, b, _), e in zip(segments, against, strict=True) if e > 3]
            yield float(sum(e for e in against if e > 1) or max(against)), n, passages, max(s for _, _, s in segments)


def _probability(model: ToxicityModel, evidence: float) -> float:
    return float(1 / (1 + np.exp(-(model.weights[0] + model.weights[1] * min(evidence, 50.0)))))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn which words are toxic, and how high clean texts score by chance.

    Word log-odds between toxic and clean texts are drawn towards no
    difference by a Dirichlet prior that follows the words' overall
    frequency; words that differ by ``MIN_DEVIATION`` standard deviations
    and ``MIN_ODDS`` count. ``labels`` has doc_id and toxic (0 or 1; others are ignored). With
    no toxic or no clean text no word counts, and every score is low.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "toxicity")
    known = _labelled(docs, labels)
    counts = materialize(known.mapInArrow(_count_words, "word long, bad long, good long")
                         .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), f"{folder}/words")
    bad, good = (int(x or 0) for x in counts.agg(F.sum("bad"), F.sum("good")).first())
    if not bad or not good:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0)
    weight = PRIOR_SHARE * min(bad, good)
    prior = weight * (F.col("bad") + F.col("good")) / F.lit(float(bad + good))

    def log_odds(part: str, total: int):
        mine = F.col(part) + prior
        return F.log(mine / (F.lit(total + weight) - mine))

    spread = F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("good") + prior))
    rated = counts.select("word", "bad", "good", (log_odds("bad", bad) - log_odds("good", good)).alias("odds"), spread.alias("spread"))
    # The words of at most TRAINING_ROWS texts, so their number is bounded too.
    top = rated.where((F.col("odds") >= MIN_DEVIATION * F.col("spread")) & (F.col("odds") >= MIN_ODDS) & (F.col("bad") >= 3)).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    other = float(np.log((1 - top["bad"].sum() / bad) / (1 - top["good"].sum() / good))) if len(top) else -1.0
    model = ToxicityModel(words[order], top["odds"].to_numpy(float)[order], min(other, -1e-3))

    def measure(model: ToxicityModel) -> DataFrame:
        """Label, evidence, words and best score of the labelled texts."""
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = list(_evidence(model, batch.column(0)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).cast(pa.int32()), pa.array([r[0] for r in rows], pa.float64()),
                    pa.array([r[1] for r in rows], pa.int64()), pa.array([float(r[3]) for r in rows], pa.float64())],
                    ["toxic", "evidence", "n", "best"])
        return known.mapInArrow(run, "toxic int, evidence double, n long, best double")

    # One clean text in twenty reaches this score by chance, which fixes the scale.
    clean = measure(model).where("toxic = 0")
    high, texts, length = clean.agg(F.percentile_approx("best", 0.95, 1000), F.count(F.lit(1)), F.sum("n")).first()
    model = replace(model, scale=0.05 * texts / max(length or 1, 1) * float(np.exp(min(high or 0.0, 30.0))))
    bins = (measure(model).groupBy(F.round(F.least("evidence", F.lit(50.0)), 1).alias("x"))
            .agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).toPandas())
    return replace(model, weights=_fit_line(*(bins[c].to_numpy(float) for c in ("x", "bad", "all"))))


def _fit_line(x: np.ndarray, bad: np.ndarray, total: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable from counts per value, with a slight pull to zero."""
    w = np.zeros(2)
    design = np.c_[np.ones_like(x), x]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design.T * (total * p * (1 - p))) @ design + 1e-2 * np.eye(2), design.T @ (bad - total * p) - 1e-2 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(max(w[1], 0.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every text: doc_id, score (0 to 1) and its significant toxic passages. Null texts count as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_evidence(model, batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([_probability(model, r[0]) for r in rows], pa.float64()),
                                              pa.array([r[2] for r in rows], pa.list_(pa.string()))], ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, passages array<string>")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """Keep the rows whose text scores below the limit, with all their columns; null and empty texts stay."""
    place = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_probability(model, r[0]) < limit for r in _evidence(model, batch.column(place))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def corpus_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels to measure the model."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_corpus(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
