"""Grouping near-duplicate texts by weighted MinHash over TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.components import connected_components
from revsense.llm.corpus import hash_text, number_rows, read_corpus
from revsense.llm.word_hashes import hash_words, mix, slices
from revsense.session import materialize, work_dir

WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity s meet in a band with probability s**ROWS: at 0.8, 998 of 1,000 pairs meet in one of the bands.
BANDS, ROWS = 12, 4
#: Texts of one group that a task compares at once.
BLOCK = 256
#: Document frequencies are counted in this many slots. Shingles in a slot share its count, so frequencies
#: below about 1 in 1,000 documents are not told apart, at any size of the corpus.
SLOT_BITS = 17
RARITY = 0.2
_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64((1 << 48) - 1)


def _draws(seed: int = 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the three random variables of consistent weighted sampling: r, ln c and beta."""
    rng = np.random.default_rng(seed)
    return rng.gamma(2, 1, 1 << 16), np.log(rng.gamma(2, 1, 1 << 16)), rng.random(1 << 16)


_R, _LOG_C, _BETA = _draws()
_SEEDS = np.random.default_rng(21).integers(1, 1 << 62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = np.random.default_rng(22).integers(1, 1 << 62, WORDS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct five-word shingles with their term frequency, for runs of rows.

    The frequency is damped (one more for each factor e), so that a line which
    a text repeats many times does not outweigh the rest of it.
    A key holds the row (from the start of the run) in its upper 16 bits and
    the shingle's hash below. A text of one to four words is one shingle; a
    text without words has none.
    """
    for start in range(0, len(texts), 60_000):
        for row, end, data, offsets in slices(texts[start:start + 60_000]):
            words = hash_words(data, offsets)
            counts = np.diff(words.firsts)
            padded = np.r_[words.hashes, np.zeros(WORDS, np.uint64)]
            joined = sum((padded[k:k + len(words.hashes)] * _STEPS[k] for k in range(WORDS)), np.zeros(len(words.hashes), np.uint64))
            rows = np.repeat(np.arange(end - row), counts)
            left = words.firsts[1:][rows] - np.arange(len(rows))
            for i in np.flatnonzero((counts > 0) & (counts < WORDS)).tolist():
                own = slice(words.firsts[i], words.firsts[i] + counts[i])
                joined[own.start] = (words.hashes[own] * _STEPS[:counts[i]]).sum(dtype=np.uint64)
                left[own.start] = WORDS
            whole = left >= WORDS
            keys = np.sort((rows[whole].astype(np.uint64) << _HASH_BITS) | (mix(joined[whole]) & _HASH_MASK))
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
            yield start + row, start + end, keys[first], 1 + np.log(np.diff(np.r_[first, len(keys)]))


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys & _HASH_MASK) >> np.uint64(48 - SLOT_BITS)).astype(np.int64)


def rarity(docs: DataFrame) -> np.ndarray:
    """The weight of each slot: 1, and up to ``RARITY`` more for rare shingles.

    The bonus is the inverse document frequency over all documents, scaled to
    its maximum. It is small on purpose: the shingles of a large group of near
    copies are common, and with full weight on the rare words that differ, the
    group would fall apart.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, keys, _ in shingles(batch.column(0)):
                total += np.bincount(_slot(keys), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots])], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(1 << SLOT_BITS)
    found[counted["slot"].to_numpy(np.int64)] = counted["n"]
    idf = np.log1p(max(1, docs.count()) / np.maximum(found, 1))
    return (1 + RARITY * idf / idf.max()).astype(np.float32)


def band_keys(keys: np.ndarray, times: np.ndarray, rows: int, idf: np.ndarray,
              bands: int = BANDS, width: int = ROWS) -> np.ndarray:
    """One key per row and band, equal for rows whose samples in that band are equal.

    Improved consistent weighted sampling: two weighted sets draw the same
    sample with a probability equal to their weighted Jaccard similarity. The
    drawn shingle is known by the value that won, so no position is kept.
    """
    owner = (keys >> _HASH_BITS).astype(np.int64)
    starts = np.searchsorted(owner, np.arange(rows))
    some = np.flatnonzero(np.diff(np.r_[starts, len(keys)]))
    log_weight = np.log(times * idf[_slot(keys)])
    hashes = mix(keys & _HASH_MASK)
    out = np.zeros((len(some), bands), np.uint64)
    for k, seed in enumerate(_SEEDS[:bands * width]):
        bits = hashes * seed
        r = _R[bits >> np.uint64(48)]
        beta = _BETA[(bits >> np.uint64(32)) & np.uint64(0xFFFF)]
        level = np.floor(log_weight / r + beta)
        value = _LOG_C[(bits >> np.uint64(16)) & np.uint64(0xFFFF)] - r * (level - beta + 1)
        least = np.minimum.reduceat(value, starts[some]) if len(some) else np.zeros(0)
        out[:, k // width] = mix(out[:, k // width] + least.view(np.uint64) + np.uint64(k))
    full = np.zeros((rows, bands), np.uint64)
    full[some] = out
    return full


def similarity(a: pa.Array, b: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each row; 0 where either has no words."""
    out = np.zeros(len(a))
    for at in range(0, len(a), 200):
        sides = []
        for texts in (a[at:at + 200], b[at:at + 200]):
            found = [(keys + (np.uint64(row) << _HASH_BITS), times * idf[_slot(keys)]) for row, _, keys, times in shingles(texts)]
            sides.append([np.concatenate(x) for x in zip(*found, strict=True)])
        (left, left_weight), (right, right_weight) = sides
        n = min(200, len(a) - at)
        _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
        shared = np.bincount((left[i] >> _HASH_BITS).astype(np.int64), np.minimum(left_weight[i], right_weight[j]), n)
        both = sum(np.bincount((k >> _HASH_BITS).astype(np.int64), w, n) for k, w in ((left, left_weight), (right, right_weight)))
        out[at:at + n] = shared / np.maximum(both - shared, 1e-9)
    return out


def linked_texts(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """For each text of a block, the first one that a chain of near duplicates connects it to.

    All similarities come from one matrix product. For that, a shingle that
    occurs more often is split into levels, which a text has or has not.
    """
    found = [(keys, times, row) for row, _, keys, times in shingles(texts)]
    rows = np.concatenate([(k >> _HASH_BITS).astype(np.int64) + row for k, _, row in found])
    keys, times = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    values, height = np.unique(times, return_inverse=True)
    entry = np.repeat(np.arange(len(keys)), height + 1)
    level = np.arange(len(entry)) - np.repeat(np.cumsum(height + 1) - height - 1, height + 1)
    weight = np.diff(np.r_[0, values])[level] * idf[_slot(keys)][entry]
    rows = rows[entry]
    total = np.bincount(rows, weight, len(texts))
    _, column, count = np.unique((keys[entry] & _HASH_MASK) | (level.astype(np.uint64) << _HASH_BITS), return_inverse=True, return_counts=True)
    several = count > 1
    place = np.cumsum(several) - 1
    kept = np.flatnonzero(several[column])
    kept = kept[np.argsort(column[kept], kind="stable")]
    column = place[column[kept]]
    shared = np.zeros((len(texts), len(texts)))
    for start in range(0, int(several.sum()), 2048):
        part = slice(*np.searchsorted(column, [start, start + 2048]))
        has = np.zeros((len(texts), 2048))
        has[rows[kept[part]], column[part] - start] = np.sqrt(weight[kept[part]])
        shared += has @ has.T
    near = (shared > 0) & (shared >= SIMILARITY * (total[:, None] + total - shared) - 1e-9)
    np.fill_diagonal(near, True)
    first = np.arange(len(texts))
    while True:
        lower = np.where(near, first, len(texts)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _signed(docs: DataFrame, idf: np.ndarray, bands: int, width: int) -> DataFrame:
    """Per document, the total weight of its shingles and its band keys (0 for a text without words)."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, weights = [np.zeros((0, bands), np.uint64)], [np.zeros(0)]
            for row, end, found, times in shingles(batch.column(2)):
                keys.append(band_keys(found, times, end - row, idf, bands, width))
                weights.append(np.bincount((found >> _HASH_BITS).astype(np.int64), times * idf[_slot(found)], end - row))
            keys = np.concatenate(keys)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(weights)), lists], ["doc_id", "same", "weight", "bands"])

    return docs.select("doc_id", "same", "text").mapInArrow(sign, "doc_id long, same string, weight double, bands array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = similarity(batch.column(2), batch.column(3), idf) >= SIMILARITY
            yield batch.select([0, 1]).filter(pa.array(near))

    one, two = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _compared(cells: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Links ``(a, b)`` that connect the near duplicates within each cell, given as ``(cell, doc_id)``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, held = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(ids) > 1:
                first = linked_texts(pa.array(held, pa.string()), idf)
                some = np.flatnonzero(first != np.arange(len(ids)))
                own = np.array(ids)
                yield pa.RecordBatch.from_arrays([pa.array(own[first[some]]), pa.array(own[some])], ["a", "b"])

        for batch in batches:
            for its_cell, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if its_cell != cell:
                    yield from links()
                    cell, ids, held = its_cell, [], []
                ids.append(doc_id)
                held.append(text)
        yield from links()

    return (cells.join(texts.select("doc_id", "text"), "doc_id").select("cell", "doc_id", "text")
            .repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(run, "a long, b long"))


def _blocks(n: Column) -> Column:
    return F.ceil(n / BLOCK).cast("int")


def _links_between_blocks(members: DataFrame, linked: DataFrame, texts: DataFrame, idf: np.ndarray, folder: str) -> DataFrame:
    """Links in groups of several blocks whose members are still in several classes.

    Only what is not in a group's largest class has to meet the rest, block by block.
    """
    placed = (members.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("key", "doc_id", F.coalesce("component", "doc_id").alias("class_id")))
    sizes = materialize(placed.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("size")), f"{folder}/sizes")
    groups = (sizes.groupBy("key").agg(F.sum("size").alias("n"), F.max("size").alias("most"), F.max_by("class_id", "size").alias("largest"))
              .where("most < n").select("key", "largest", _blocks(F.col("n")).alias("across"), _blocks(F.col("n") - F.col("most")).alias("down")))
    open_ = placed.join(groups, "key")

    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("doc_id", "key"), F.col(n)).cast("int")

    def cells(rows: DataFrame, i: Column, j: Column) -> DataFrame:
        return rows.withColumn("i", i).withColumn("j", j).select(F.xxhash64("key", "i", "j").alias("cell"), "doc_id")

    whole = cells(open_, block("across"), F.explode(F.sequence(F.lit(0), F.col("down") - 1)))
    rest = cells(open_.where("class_id <> largest"), F.explode(F.sequence(F.lit(0), F.col("across") - 1)), block("down"))
    return _compared(whole.union(rest).distinct(), texts, idf)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Give every document the class of its near duplicates.

    Equal texts are one class at once (null counts as empty); only the lowest
    doc_id of each goes on. Texts that share a band are a group. Groups of two
    are compared as pairs, larger ones in blocks of ``BLOCK`` texts, from which only
    the links that hold a class together come back, never all pairs. In groups
    of several blocks, the members outside the largest class then meet all
    others. A link is a weighted Jaccard similarity of at least
    ``SIMILARITY``; classes are the connected components of links, so no text
    needs to be compared with others of its class.

    Returns doc_id and class_id, the lowest doc_id of the class. Rows that
    repeat a doc_id are one document, known by one of its texts.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")
    docs = docs.where("doc_id is not null").select("doc_id", hash_text(F.col("text")).alias("same"), F.coalesce("text", F.lit("")).alias("text"))
    idf = rarity(docs)
    signed = materialize(_signed(docs, idf, BANDS, ROWS), f"{folder}/signed")
    first = materialize(signed.groupBy("same").agg(F.min("doc_id").alias("first")), f"{folder}/first")
    chosen = signed.join(first, (signed["same"] == first["same"]) & (signed["doc_id"] == first["first"]), "left_semi").dropDuplicates(["doc_id"])
    members = materialize(chosen.select("doc_id", "weight", F.posexplode("bands").alias("band", "key")).where("key <> 0")
                          .select("doc_id", "weight", F.xxhash64("band", "key").alias("key")), f"{folder}/members")

    # Bands with the same members are one group.
    number = F.xxhash64("doc_id").cast("decimal(20,0)")
    groups = (members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                         F.sum(number).alias("sum"), F.min("weight").alias("light"), F.max("weight").alias("heavy"))
              .where("n > 1").groupBy("n", "a", "b", "sum", "light", "heavy").agg(F.min("key").alias("key")))
    groups = materialize(groups, f"{folder}/groups")
    pairs = groups.where((F.col("n") == 2) & (F.col("light") >= SIMILARITY * F.col("heavy") - 1e-3)).select("a", "b")
    large = materialize(members.join(groups.where("n > 2").select("key", "n"), "key").select("key", "n", "doc_id"), f"{folder}/large")
    wanted = large.select("doc_id").union(pairs.select("a")).union(pairs.select("b")).distinct()
    # These ids grow with the corpus, so they are never broadcast.
    texts = materialize(docs.join(wanted.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), f"{folder}/texts")

    cells = large.select(F.xxhash64("key", F.pmod(F.xxhash64("doc_id", "key"), _blocks(F.col("n")))).alias("cell"), "doc_id")
    links = materialize(_verified(pairs, texts, idf).union(_compared(cells, texts, idf)), f"{folder}/links")
    linked = connected_components(links)
    several = large.where(F.col("n") > BLOCK)
    if not several.isEmpty():
        more = materialize(_links_between_blocks(several, linked, texts, idf, folder), f"{folder}/more-links")
        linked = connected_components(links.union(more))

    firsts = first.join(linked, F.col("first") == F.col("node"), "left").select("same", F.coalesce("component", "first").alias("class_id"))
    return signed.join(firsts, "same").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))


def corpus_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents into classes of near duplicates, of which training needs one each."""
    return near_duplicate_classes(read_corpus(spark, tables_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each class of near duplicates (the lowest doc_id, null last), with all its columns.

    Rows with a null or repeated doc_id are judged by their own text, like all others.
    """
    rows = number_rows(docs)
    classes = near_duplicate_classes(rows.select(F.col("key").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = (rows.select("key", "row.doc_id").join(classes, "key").groupBy("class_id").agg(F.min(order).alias("first")).select("first.key"))
    return rows.join(kept, "key", "left_semi").select("row.*")
