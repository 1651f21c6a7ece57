"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revsense.llm.corpus import read_corpus

SPACE = "▁"
#: Characters encoded at once, and distinct words remembered per Python worker.
CHUNK_CHARS = 4_000_000
CACHED_WORDS = 200_000
_NEVER = np.iinfo(np.int32).max


class PieceCodec:
    """Encode and decode with the vocabulary of a SentencePiece BPE model with byte fallback.

    Merging follows the library: the best-scored adjacent pair first, the
    leftmost on a tie. No piece holds a character followed by a space, so a
    text splits into words that merge independently, and every distinct word
    is merged once. All new words merge together in vectorised rounds.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = vocabulary.get_piece_size()
        names = [vocabulary.id_to_piece(i) for i in range(n)]
        self.bytes_at = next(i for i in range(n) if vocabulary.is_byte(i))
        plain = [i for i in range(n) if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))]
        ids = {names[i]: i for i in plain}
        self.written = [b"" if vocabulary.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(n)]
        self.written[self.bytes_at:self.bytes_at + 256] = [bytes([b]) for b in range(256)]

        # Every way to make a piece of two others, with the rank of the piece: pairs of lower rank merge first.
        _, rank = np.unique([-vocabulary.get_score(i) for i in plain], return_inverse=True)
        ranks = dict(zip(plain, rank.tolist(), strict=True))
        self.pairs = sorted((ids[p[:k]] * n + ids[p[k:]], ranks[i], i) for p, i in ids.items()
                            for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.size = n
        self.keys, self.ranks, self.merged = (np.array(x) for x in zip(*self.pairs, strict=True))
        self.ranks = self.ranks.astype(np.int32)
        # A rank is steady if its merge never makes a pair that should merge before its other occurrences.
        self.steady = np.ones(len(plain) + 1, bool)
        for part in (self.keys // n, self.keys % n):
            own = np.array([ranks[i] for i in part.tolist()])
            self.steady[own[self.ranks <= own]] = False
        self.steady[np.flatnonzero(np.bincount(rank) > 1)] = False

        chars = sorted((ord(p), i) for p, i in ids.items() if len(p) == 1)
        self.chars, self.char_ids = np.array([c for c, _ in chars]), np.array([i for _, i in chars])
        inner = set("".join(p for p in ids if len(p) > 1))
        alone = re.escape("".join(c for c in "\t\n\x0b\x0c\r" if c not in inner)) or "\n"
        run = max(len(p) for p in ids if not p.strip(SPACE))
        # A long run of spaces fills with the longest space piece from the left.
        self.words = re.compile(rf" {{{run}}}(?= {{{2 * run}}})|[{alone}]| *[^ {alone}]+| +")
        self.cache: dict[str, tuple[int, ...]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; pairs without a piece never merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(known, self.ranks[at], _NEVER), self.merged[at]

    def merge_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Encode words in rounds.

        Each round finds the lowest pair rank of every word and merges all its
        non-overlapping occurrences from the left at once (only the first
        where the rank is not steady), then closes the gaps. A word leaves
        when none of its pairs is a piece.
        """
        points = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        at = np.minimum(np.searchsorted(self.chars, points), len(self.chars) - 1)
        # A character without a piece keeps its code point as a negative number until the end.
        symbol = np.where(self.chars[at] == points, self.char_ids[at], -1 - points)
        out: list[list[int]] = [[] for _ in words]
        rank, merged = np.full(len(symbol), _NEVER, np.int32), np.zeros(len(symbol), np.int64)
        fresh = np.arange(len(symbol) - 1)
        while len(symbol):
            fresh = fresh[word[fresh] == word[fresh + 1]]
            rank[fresh], merged[fresh] = self._rank(symbol[fresh], symbol[fresh + 1])
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            done = best == _NEVER
            if done.any():
                gone = np.repeat(done, sizes)
                ended = symbol[gone].tolist()
                ends = np.cumsum(sizes[done]).tolist()
                for w, a, b in zip(word[starts[done]].tolist(), [0, *ends[:-1]], ends, strict=True):
                    out[w] = ended[a:b]
                symbol, word, rank, merged = symbol[~gone], word[~gone], rank[~gone], merged[~gone]
                best, sizes = best[~done], sizes[~done]
                if not len(symbol):
                    break
            lowest = np.repeat(best, sizes)
            hit = np.flatnonzero(rank == lowest)
            new_run = np.r_[True, np.diff(hit) > 1]
            offset = np.arange(len(hit)) - np.maximum.accumulate(np.where(new_run, np.arange(len(hit)), 0))
            first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            hit = hit[np.where(self.steady[lowest[hit]], offset % 2 == 0, first)]
            symbol[hit] = merged[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            rank[hit] = _NEVER
            place = (np.cumsum(keep) - 1)[hit]
            symbol, word, rank, merged = symbol[keep], word[keep], rank[keep], merged[keep]
            fresh = np.r_[place, place - 1]
            fresh = fresh[(fresh >= 0) & (fresh < len(symbol) - 1)]
            rank[place] = _NEVER
        return [tuple(ids) if min(ids, default=0) >= 0 else tuple(chain.from_iterable(map(self._fallback, ids))) for ids in out]

    def _fallback(self, symbol: int) -> list[int]:
        return [symbol] if symbol >= 0 else [self.bytes_at + b for b in chr(-1 - symbol).encode("utf-8", "replace")]

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Piece ids of each text, without begin or end ids; none for null and empty texts."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(self.words.findall(" " + text.replace(SPACE, " ")) if text else [])
            size += len(text or "")
            if size >= CHUNK_CHARS:
                yield from self._encode_split(chunk)
                chunk, size = [], 0
        yield from self._encode_split(chunk)

    def _encode_split(self, chunk: list[list[str]]) -> Iterator[list[int]]:
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list(set(chain.from_iterable(chunk)) - self.cache.keys())
        if new:
            self.cache.update(zip(new, self.merge_words(new), strict=True))
        for words in chunk:
            yield list(chain.from_iterable(map(self.cache.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; bytes that are not UTF-8 become replacement characters."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_CODECS: dict[str, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker and model, so that tasks share its words."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32,000-piece BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _map_texts(docs: DataFrame, schema: str, columns: Callable[[PieceCodec, pa.RecordBatch], list], model: bytes) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns(codec, part)], names)

    names = [x.split()[0] for x in schema.split(",")]
    return docs.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids per document, as ``(doc_id, ids)``; none for a null or empty text."""
    return _map_texts(docs.select("doc_id", "text"), "doc_id long, ids array<int>",
                      lambda codec, part: [pa.array(codec.encode(part.column(1).to_pylist()), pa.list_(pa.int32()))], model)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The text of each row of ``(doc_id, ids)``; empty for null or no ids."""
    return _map_texts(encoded.select("doc_id", "ids"), "doc_id long, text string",
                      lambda codec, part: [pa.array([codec.decode(x or []) for x in part.column(1).to_pylist()])], model)


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode every text, decode it again, and fingerprint both results.

    Rows are kept one for one; null texts count as empty. Returns doc_id,
    n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8).
    """
    def columns(codec: PieceCodec, part: pa.RecordBatch) -> list:
        sizes, ids_sums, text_sums = [], [], []
        digits = [str(i) for i in range(codec.size)]
        for ids in codec.encode(part.column(1).to_pylist()):
            sizes.append(len(ids))
            ids_sums.append(hashlib.sha256(",".join(map(digits.__getitem__, ids)).encode()).hexdigest())
            text_sums.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
        return [pa.array(sizes, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())]

    return _map_texts(docs.select("doc_id", "text"), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", columns, model)


def encode_corpus(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokenise every document and prove that its tokens give the text back."""
    return round_trip(read_corpus(spark, tables_dir, "documents"), read_model(model_path))
