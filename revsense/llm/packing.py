"""Packing documents into full training windows together with their lexical neighbours."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.corpus import read_corpus

#: Documents that one shard of the index holds on average, and at most at once in memory.
SHARD_DOCUMENTS, BLOCK_DOCUMENTS = 1024, 2048
#: Okapi BM25: how fast repeats of a term saturate, and how much length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Characters tokenised at once, and words of other than Latin letters remembered per Python worker.
CHUNK_CHARS, CACHED_WORDS = 8_000_000, 500_000

# How byte-level BPE splits words without inner blanks, and the line feeds between them.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n"""
_LATIN_WORD = r"^ ?[!-~¡-ɏ]+\z"
_IDS = np.dtype("<u4")
PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def _byte_of_char() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as the characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


_OTHER, _BLANK, _LINE_FEED, _ALPHANUMERIC, _PUNCTUATION, _FOREIGN = range(6)


def _kind_of_byte(byte: int) -> int:
    """What a byte of UTF-8 tells about its character; _FOREIGN begins one outside ASCII that is never blank."""
    if 0x21 <= byte <= 0x7E:
        return _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION
    if 0xC3 <= byte <= 0xE0 or 0xE4 <= byte <= 0xF4:
        return _FOREIGN
    return {0x20: _BLANK, 0x0A: _LINE_FEED}.get(byte, _OTHER)


_KINDS = bytes(map(_kind_of_byte, range(256)))


def _word_starts(text: bytes) -> np.ndarray:
    """Marks bytes of UTF-8 text where byte-level BPE starts a new word whatever surrounds them; not all such places.

    These are a blank before a visible character, punctuation after an ASCII
    letter or digit, and both ends of a single line feed between visible characters.
    """
    kinds = np.frombuffer(text.translate(_KINDS), np.uint8)
    starts = np.zeros(len(kinds), bool)
    starts[:-1] = (kinds[:-1] == _BLANK) & (kinds[1:] >= _ALPHANUMERIC)
    starts[1:] |= (kinds[:-1] == _ALPHANUMERIC) & (kinds[1:] == _PUNCTUATION)
    feeds = np.flatnonzero(kinds[1:-1] == _LINE_FEED) + 1
    feeds = feeds[np.isin(kinds[feeds - 1], (_ALPHANUMERIC, _PUNCTUATION)) & (kinds[feeds + 1] >= _ALPHANUMERIC)]
    starts[feeds] = starts[feeds + 1] = True
    return starts


class WordTokenizer:
    """Encodes texts as a byte-level BPE tokenizer file defines it, every distinct word of the given texts once.

    Words of Latin letters go through tiktoken with the file's vocabulary, in
    which a token's id is its merge rank; all others, and texts that hold a
    special token, through tokenizers itself.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = sorted({t.content for t in self.tokenizer.get_added_tokens_decoder().values()})
        byte = _byte_of_char()
        ranks = {bytes(map(byte.__getitem__, name)): i for name, i in self.tokenizer.get_vocab().items() if name not in self.special}
        self.latin = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.line_feed = ranks[b"\n"]
        self.known: dict[str, bytes] = {}

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False) if texts else []
        return [np.array(e.ids, _IDS).tobytes() for e in encoded]

    def _encode_latin(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Ids of words without line feeds: encoded as the lines of one text."""
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(self.latin.encode_ordinary(lines), _IDS)
        ends = np.flatnonzero(ids == self.line_feed)
        offsets = 4 * np.r_[0, ends - np.arange(len(ends))]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.delete(ids, ends))]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _encode_other(self, words: list[str]) -> pa.LargeBinaryArray:
        """Ids of distinct words, remembered for later texts."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self._encode_each(new), strict=True))
        return pa.array([self.known[w] for w in words], pa.large_binary())

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Ids of words that may repeat."""
        words = words.dictionary_encode()
        latin = pc.match_substring_regex(words.dictionary, _LATIN_WORD)
        other = pc.invert(latin)
        ids = pa.concat_arrays([self._encode_latin(words.dictionary.filter(latin)),
                                self._encode_other(words.dictionary.filter(other).to_pylist())])
        # The place of each distinct word in ``ids``, where Latin words come first.
        place = np.argsort(np.argsort(other.to_numpy(zero_copy_only=False), kind="stable"))
        return ids.take(pa.array(place[words.indices.to_numpy()]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        parts = [t.encode() for t in texts]
        for i in whole:
            parts[i] = b""
        data, ends = b"".join(parts), np.cumsum([0, *map(len, parts)])
        starts = np.append(_word_starts(data), True)
        starts[ends] = True
        cuts = np.flatnonzero(starts)
        ids = self._encode_words(pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)))
        at = np.frombuffer(ids.buffers()[1], np.int64, len(cuts))[np.searchsorted(cuts, ends)].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        encoded = [bytes(joined[a:b]) for a, b in zip(at, at[1:])]
        for i, own in zip(whole, self._encode_each([texts[i] for i in whole]), strict=True):
            encoded[i] = own
        return encoded


_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that tasks share its words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if definition not in _TOKENIZERS:
        _TOKENIZERS[definition] = WordTokenizer(definition)
    return _TOKENIZERS[definition]


def _in_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts, null as empty, of about CHUNK_CHARS characters, with the place of their first."""
    chunk, size, start = [], 0, 0
    for i, text in enumerate(texts):
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield start, chunk
            chunk, size, start = [], 0, i + 1
    if chunk:
        yield start, chunk


class Bm25Index:
    """An inverted index over the token ids of a shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        n = len(documents)
        sizes = np.array([len(d) for d in documents])
        tokens = np.concatenate(documents).astype(np.int64)
        pairs, counts = np.unique(np.repeat(np.arange(n), sizes) << 32 | tokens, return_counts=True)
        doc, term = pairs >> 32, pairs & 0xFFFFFFFF
        vocabulary, self.terms = np.unique(term, return_inverse=True)
        self.starts = np.searchsorted(doc, np.arange(n + 1))
        spread = np.bincount(self.terms, minlength=len(vocabulary))
        rarity = np.log1p((n - spread + 0.5) / (spread + 0.5))
        damped = counts + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * (sizes / sizes.mean())[doc])
        order = np.argsort(self.terms, kind="stable")
        self.holders = doc[order]
        self.weights = (rarity[self.terms] * counts * (SATURATION + 1) / damped)[order]
        self.postings = np.r_[0, np.cumsum(spread)]
        self.size = n

    def neighbours(self, document: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents by falling score for the terms of a document; ties in their order."""
        terms = self.terms[self.starts[document]:self.starts[document + 1]]
        first, sizes = self.postings[terms], self.postings[terms + 1] - self.postings[terms]
        at = np.arange(sizes.sum()) + np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        scores = np.bincount(self.holders[at], self.weights[at], self.size)
        left = np.flatnonzero(unused)
        return left[np.argsort(-scores[left], kind="stable")]


def fill_windows(documents: list[np.ndarray], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Pack documents shorter than a window into full windows of pieces ``(document, start, end)``.

    Each seed is followed by its nearest unused neighbours that fit whole;
    where none fits, the nearest is cut, and its rest becomes the next seed.
    Only the last window can stay short.
    """
    if not documents:
        return
    index = Bm25Index(documents)
    sizes = np.array([len(d) for d in documents])
    unused = np.ones(len(documents), bool)
    seed, start = 0, 0
    while True:
        unused[seed] = False
        pieces, room = [(seed, start, int(sizes[seed]))], int(window - sizes[seed] + start)
        nearest = index.neighbours(seed, unused) if room else np.flatnonzero(unused)
        while len(fitting := nearest[sizes[nearest] <= room]):
            pick = int(fitting[0])
            pieces.append((pick, 0, int(sizes[pick])))
            unused[pick] = False
            room -= int(sizes[pick])
            nearest = nearest[nearest != pick]
        if len(nearest):
            seed, start = int(nearest[0]), room
            if room:
                pieces.append((seed, 0, room))
        yield pieces
        if not len(nearest):
            return


def split_at_powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a short window into sequences whose lengths are powers of two, longest first, so that none needs padding."""
    left = sum(end - start for _, start, end in pieces)
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            document, start, end = pieces.pop()
            cut = min(end, start + room)
            sequence.append((document, start, cut))
            room -= cut - start
            if cut < end:
                pieces.append((document, cut, end))
        yield sequence


def _pack(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Pack the sorted windows and rests of one or more shards; full windows pass at once."""
    shard, held, number = None, [], 0

    def numbered(sequences: Iterable[list[tuple[int, int, int]]]) -> Iterator[tuple]:
        nonlocal number
        for pieces in sequences:
            offset = 0
            for row, start, end in pieces:
                doc_id, before, total, ids = held[row]
                yield doc_id, before + start, end - start, total, (shard << 32) + number, offset, ids[4 * start:4 * end]
                offset += end - start
            number += 1

    def packed() -> Iterator[tuple]:
        windows = fill_windows([np.frombuffer(r[3], _IDS) for r in held], window)
        for pieces in windows:
            full = sum(end - start for _, start, end in pieces) == window
            yield from numbered([pieces] if full else split_at_powers_of_two(pieces))
        held.clear()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [key, *[pa.int64()] * 5, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], PIECE_COLUMNS)

    for batch in batches:
        out, key = [], batch.column(1).type
        for its_shard, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if its_shard != shard or len(held) == BLOCK_DOCUMENTS:
                out += packed()
                number = number if its_shard == shard else 0
                shard = its_shard
            doc_id, start, total, ids = row
            if len(ids) == 4 * window:
                out.append((doc_id, start, window, total, (shard << 32) + number, 0, ids))
                number += 1
            else:
                held.append(row)
        if out:
            yield table(out)
    if held:
        yield table(list(packed()))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``window`` tokens, without padding.

    ``tokenizer`` is the text of a byte-level BPE tokenizer file. A document
    is its token ids and then ``end_id``. Each full window of a long document
    is a sequence of its own. The rests go to shards of an inverted index,
    where BM25 finds the neighbours that fill a window. What is left of a
    shard becomes sequences whose lengths are powers of two. The result is the
    same however the table is partitioned.

    Null and empty texts are documents of one token. Rows that repeat a doc_id, or
    have none, are documents of their own; other columns are ignored. Returns
    one row per piece: doc_id, start (tokens of its document before it),
    length, doc_tokens, sequence_id, offset (tokens of its sequence before
    it) and ids (little-endian 32-bit).
    """
    shards = max(1, math.ceil(docs.count() / SHARD_DOCUMENTS))
    key = docs.schema["doc_id"].dataType.simpleString()
    mark = np.array([end_id], _IDS).tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _tokenizer(tokenizer)
        for batch in batches:
            for first, texts in _in_chunks(batch.column(2).to_pylist()):
                at, starts, totals, pieces = [], [], [], []
                for i, ids in enumerate(codec.encode(texts), first):
                    ids += mark
                    for start in range(0, len(ids), 4 * window):
                        at.append(i)
                        starts.append(start // 4)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[start:start + 4 * window])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(starts, pa.int64()),
                     pa.array(totals, pa.int64()), pa.array(pieces, pa.binary())], ["shard", "doc_id", "start", "doc_tokens", "ids"])

    shape = ", ".join(f"{c} {t}" for c, t in zip(PIECE_COLUMNS, [key, *["long"] * 5, "binary"], strict=True))
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard")
    pieces = docs.select(shard, "doc_id", "text").mapInArrow(cut, f"shard long, doc_id {key}, start long, doc_tokens long, ids binary")
    return pieces.repartition("shard").sortWithinPartitions("shard", "doc_id", "start", "ids") \
        .mapInArrow(lambda batches: _pack(batches, window), shape)


def pack_corpus(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all documents into windows of 2,048 tokens, with a checksum of each piece's ids.

    The default tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        packed = pack_documents(read_corpus(spark, tables_dir, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
