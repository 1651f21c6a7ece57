"""Scoring texts with an n-gram model held in a compact trie."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.corpus import read_corpus
from revsense.llm.word_hashes import hash_words, slices
from revsense.session import materialize, work_dir

#: The hash of the token that ends every text; no word has it but by chance.
END = np.uint64(0x5EED)
DISCOUNT = 0.75
#: What the codes of a pair's count stand for: counts up to 128 are exact, higher ones within a tenth.
_STEP = 0.2
_SEEN = np.r_[np.arange(1, 129), 128 * np.exp(_STEP * np.arange(1, 129))]


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of runs of texts, each text followed by its end token, and the numbers of the end tokens."""
    for _, _, data, offsets in slices(texts):
        words = hash_words(data, offsets)
        yield np.insert(words.hashes, words.firsts[1:], END), words.firsts[1:] + np.arange(len(offsets) - 1)


def _mapped(runs: Iterable[np.ndarray], kind: type) -> np.ndarray:
    """The runs one after the other, in a memory-mapped file that goes when its process ends."""
    size = 0
    with tempfile.TemporaryFile() as file:
        for run in runs:
            run.astype(kind).tofile(file)
            size += len(run)
        file.flush()
        return np.memmap(file, kind, "r", shape=size) if size else np.zeros(0, kind)


def _codes(seen: np.ndarray) -> np.ndarray:
    """One byte per count, see ``_SEEN``."""
    return np.where(seen <= 128, seen - 1, np.minimum(127 + np.rint(np.log(np.maximum(seen, 128) / 128) / _STEP), 255))


class Monotone:
    """Ascending numbers, split in two as in Elias-Fano form: shared upper bits as pointers, 32 lower bits each.

    The upper bits select a short run, in which a successor search over the
    lower bits finds a number. The pointers are themselves ascending.
    """

    def __init__(self, values: np.ndarray | Iterator[np.ndarray], upper_bits: int):
        """``values`` are all numbers, or runs of them that need not fit into memory together."""
        sizes = np.zeros((1 << upper_bits) + 1, np.int64)

        def lower() -> Iterator[np.ndarray]:
            for run in [values] if isinstance(values, np.ndarray) else values:
                if len(run):
                    upper = (run >> np.uint64(32)).astype(np.int64)
                    found = np.bincount(upper - upper[0])
                    sizes[upper[0] + 1:upper[0] + 1 + len(found)] += found
                    yield run & np.uint64(0xFFFFFFFF)

        self.lower = _mapped(lower(), np.uint32)
        self.pointers = _mapped([np.cumsum(sizes)], np.int64 if len(self.lower) >> 31 else np.int32)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each number, or -1."""
        upper, lower = (values >> np.uint64(32)).astype(np.int64), (values & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        low, end = self.pointers[upper].astype(np.int64), self.pointers[upper + 1].astype(np.int64)
        high = end.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = self.lower[middle] < lower[open_]
            low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
        found = low < end
        found[found] = self.lower[low[found]] == lower[found]
        return np.where(found, low, -1)


class Trie:
    """All training tokens with their counts, and below each one its successors with quantised counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, pairs: Iterator[np.ndarray], seen: Iterator[np.ndarray]):
        self.bits = max(8, int(len(words)).bit_length())
        self.total, self.size = int(counts.sum()), len(words)
        words = words >> np.uint64(32 - self.bits)
        order = np.argsort(words)
        self.words, self.counts = Monotone(words[order], self.bits), _mapped([counts[order]], np.int64)
        self.pairs, self.codes = Monotone(pairs, self.bits), _mapped(map(_codes, seen), np.uint8)
        # Every pair is held, so what the discount takes from a token's successors is all that is left for others.
        kinds = np.diff(self.pairs.pointers)[:self.size]
        self.rest = _mapped([np.log10(np.where(kinds > 0, DISCOUNT * kinds / np.maximum(self.counts, 1), 1))], np.float32)

    def place(self, hashes: np.ndarray) -> np.ndarray:
        return self.words.find(hashes >> np.uint64(32 - self.bits))

    def alone(self, places: np.ndarray) -> np.ndarray:
        """log10 probability of tokens by themselves, one added to each count."""
        seen = np.where(places >= 0, self.counts[places], 0) if self.size else np.zeros(len(places))
        return np.log10((seen + 1) / (self.total + self.size + 1))

    def score(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and log10 probability of each token, given the one before it in its text."""
        places = self.place(hashes)
        base = self.alone(places)
        before = np.r_[-1, places[:-1]]
        before[ends[:-1] + 1] = -1
        score = base + np.where(before >= 0, self.rest[before], 0) if self.size else base.copy()
        both = np.flatnonzero((before >= 0) & (places >= 0))
        at = self.pairs.find((before[both].astype(np.uint64) << np.uint64(32)) | places[both].astype(np.uint64))
        both, at = both[at >= 0], at[at >= 0]
        score[both] = np.log10((_SEEN[self.codes[at]] - DISCOUNT) / self.counts[before[both]] + 10 ** score[both])
        return places, score


_TRIES: dict[tuple[str, ...], Trie] = {}


def _column(paths: tuple[str, ...], name: str) -> Iterator[np.ndarray]:
    """A column of a table on shared storage, in runs."""
    for path in paths:
        store, file = fs.FileSystem.from_uri(path)
        with store.open_input_file(file) as source:
            for batch in pq.ParquetFile(source).iter_batches(columns=[name]):
                yield batch.column(0).to_numpy()


def _load(words: tuple[str, ...], pairs: tuple[str, ...] = ()) -> Trie:
    """Build the trie from the count tables on shared storage, once per Python worker."""
    if words + pairs not in _TRIES:
        _TRIES.clear()
        word, count = (np.concatenate([np.zeros(0, np.int64), *_column(words, name)]) for name in ("word", "n"))
        both = ((x.view(np.uint32) for x in _column(pairs, name)) for name in ("first", "second"))
        joined = ((a.astype(np.uint64) << np.uint64(32)) | b for a, b in zip(*both, strict=True))
        _TRIES[words + pairs] = Trie(word.view(np.uint64), count, joined, _column(pairs, "n"))
    return _TRIES[words + pairs]


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the texts, as ``(word, n)``; words are 64-bit hashes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, _ in _tokens(batch.column(0)):
                words, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """How often each token follows each other one, as ``(pair, n)``.

    ``words`` are the files with the token counts of the same texts. A pair is
    the first token's place in the trie in the upper 32 bits, and the second's
    in the lower ones.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _load(words)
        for batch in batches:
            for hashes, ends in _tokens(batch.column(0)):
                places = trie.place(hashes)
                joined = np.ones(len(places) - 1, bool)
                joined[ends[:-1]] = False
                pairs, n = np.unique(((places[:-1] << 32) | places[1:])[joined], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    return docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` with a model of those in ``training``.

    Tokens are words between blanks, A-Z as a-z, and an end token per text.
    The trie holds every training token with its count, and below it all its
    successors, with absolute discounting. Null
    texts are empty and consist of the end token. Without training texts all
    tokens are unknown. Returns doc_id, n_tokens, n_known, train_tokens,
    base_score (each token by itself) and score, both as log10 probabilities.
    """
    folder = work_dir(docs.sparkSession, "language-model")
    words = materialize(count_tokens(training), f"{folder}/words")
    word_files = tuple(sorted(words.inputFiles()))
    # In order, the first tokens take next to no space in a column of their own.
    halves = F.shiftright("pair", 32).cast("int").alias("first"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("second")
    pairs = materialize(count_pairs(training, word_files).orderBy("pair").select(*halves, "n"), f"{folder}/pairs")
    files = word_files, tuple(sorted(pairs.inputFiles()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _load(*files)
        for batch in batches:
            done = 0
            for hashes, ends in _tokens(batch.column(1)):
                places, score = trie.score(hashes, ends)
                starts = np.r_[0, ends[:-1] + 1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(ends)), pa.array(ends + 1 - starts), pa.array(np.add.reduceat((places >= 0).astype(np.int64), starts)),
                    pa.array(np.full(len(ends), trie.total)), pa.array(np.add.reduceat(trie.alone(places), starts)), pa.array(np.add.reduceat(score, starts))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
                done += len(ends)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of the corpus, so that the rest can measure it."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
