"""Finding benchmark items in a corpus, also with their numbers and names changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.corpus import hash_text, read_corpus
from revsense.session import materialize, work_dir

#: Template words per window, and the share of an item's windows that counts as a leak.
WINDOW = 8
MIN_SHARE = 0.1
#: Ordinary words that a full window needs for its values to differ from the item's.
MIN_ORDINARY = 4

#: A benchmark with at most this many windows (16 bytes each) is broadcast; a larger one is joined by shuffle.
BROADCAST_WINDOWS = 4_000_000

# Placeholders go in front of the value they replace, so that a template word can still give its value.
# FIRST marks a capitalised word that begins a sentence: it can be a name or any other word.
NUMBER, NAME, UNIT, FIRST = "\x01", "\x02", "\x03", "\x04"
_POINT = r"(?<=\d)[.,](?=\d)"
_NUMBER = r"\d+(?:p\d+)*"
_NAME = r"(?<=[\p{Ll}\d,;] )\p{Lu}[\p{Ll}'’]+"
_FIRST = r"(?<![\p{L}\p{M}\p{N}'’\x02])\p{Lu}[\p{Ll}'’]+"
_UNIT = (r"(?<=\d) ?([ck]?m|[mk]?g|mph|ml|l|inches|inch|feet|ft|miles|mile|pounds|hours|hour|minutes|minute|seconds|days|day"
         r"|weeks|years|dollars|euros|percent)(?![\p{L}\p{N}])")
_BETWEEN = r"[^\p{L}\p{M}\p{N}\x01-\x04]+"


def template_words(text: Column) -> Column:
    """Lower-case words; numbers, units after them, names within a sentence and capitalised first words carry a placeholder."""
    text = F.coalesce(text, F.lit(""))
    text = F.regexp_replace(F.regexp_replace(text, _NAME, f"{NAME}$0"), _FIRST, f"{FIRST}$0")
    valued = F.regexp_replace(text, _POINT, "p")
    valued = F.regexp_replace(F.regexp_replace(valued, _UNIT, f" {UNIT}$1"), _NUMBER, f" {NUMBER}$0 ")
    text = F.when(text.rlike(r"\d"), valued).otherwise(text)
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def _windows(rows: DataFrame, key: str, length: int) -> DataFrame:
    """Two rows per window of template words, with its key, position and hash: first words as they are, and as names."""
    # Placeholders sort below all words, so most words take only the first comparison.
    plain = F.transform("words", lambda w: F.xxhash64(
        F.when(w >= "0", w).when(w > FIRST, F.substring(w, 2, 1 << 30)).otherwise(F.left(w, F.lit(1)))))
    named = F.zip_with("words", "plain", lambda w, h: F.when(w.startswith(FIRST), F.xxhash64(F.lit(NAME))).otherwise(h))

    last = F.size("plain") - length

    def window(hashes: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
            *[F.get(hashes, i + k) for k in range(length)]))

    # No filter on the size: it would move below the hashing and compute it twice.
    return (rows.select(key, "words", plain.alias("plain")).select(key, "plain", named.alias("named"))
            .select(key, (last + 1).alias("n"), F.posexplode(F.when(last >= 0, F.concat(window("plain"), window("named")))).alias("at", "hash"))
            .select(key, (F.col("at") % F.col("n")).alias("at"), (F.col("at") >= F.col("n")).alias("named"), "hash"))


def _slots(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """The template words that hold a placeholder, with their position."""
    # Without "outer", Spark would filter on the size of the words below the next join, and make every text a template once more.
    slots = rows.select(key, F.posexplode_outer("words").alias(at, value))
    return slots.where(F.left(value, F.lit(1)).isin(NUMBER, NAME, UNIT, FIRST)).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Find the documents that hold a benchmark item or a re-parameterised copy of it.

    Texts become templates: case and punctuation go, and numbers, units and
    names turn into typed placeholders. Whether a capitalised word that begins
    a sentence is a name cannot be told from one text, so all texts are read
    twice, with such words as they are and with all of them as names. Documents and items that share windows
    of ``WINDOW`` template words are candidates (an item with fewer words is
    one window of its own length). The values in the placeholders must then be
    consistent within each occurrence, the windows that match at one distance
    between document and item: there, one value of the item always stands for
    the same value in the document. Where they are not, only windows without
    placeholders count. Short items and windows of few ordinary words, such as
    sums, are common by chance, so there the values have to be the item's own. All occurrences count together, so that words put into
    an item hide nothing, and other questions of its template do not either.

    Null or empty texts hold nothing and match nothing; repeated rows and
    repeated items count once. Returns one row per doc_id and item_id with at
    least ``min_share`` of the item's windows: matched, share, and
    reparameterised (whether a value differs in every occurrence of a window).
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "leaks")
    items = materialize(benchmark.where("item_id is not null").select("item_id", template_words(F.col("text")).alias("words"))
                        .where(F.size("words") > 0), f"{folder}/items")
    size = F.least(F.size("words"), F.lit(WINDOW))
    lengths = [r[0] for r in items.select(size).distinct().collect()]
    texts = docs.where("doc_id is not null").select("doc_id", template_words(F.col("text")).alias("words"))

    found = None
    for length in lengths:
        own = materialize(_windows(items.where(size == length), "item_id", length)
                          .select("item_id", F.col("at").alias("item_at"), "named", "hash"), f"{folder}/windows-{length}")
        side = F.broadcast(own) if own.count() <= BROADCAST_WINDOWS else own
        hits = _windows(texts, "doc_id", length).join(side, ["hash", "named"]).select("doc_id", "at", "item_id", "item_at", "named", F.lit(length).alias("length"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, matched long, share double, reparameterised boolean")
    found = materialize(found.distinct().withColumn("shift", F.col("at") - F.col("item_at")), f"{folder}/hits")

    occurrence = ["doc_id", "item_id", "shift", "named"]
    item_slots = _slots(items, "item_id", "slot", "item_value")
    filled = (found.join(item_slots, "item_id").where("slot >= item_at and slot < item_at + length")
              .where(F.col("named") | (F.left("item_value", F.lit(1)) != FIRST))
              .select(*occurrence, "item_at", "length", (F.col("shift") + F.col("slot")).alias("place"),
                      F.translate("item_value", FIRST, NAME).alias("item_value")))
    held = found.select("doc_id").distinct()
    held = F.broadcast(held) if held.count() <= BROADCAST_WINDOWS else held
    named = docs.join(held, "doc_id", "left_semi").select("doc_id", template_words(F.col("text")).alias("words"))
    pairs = filled.join(_slots(named, "doc_id", "place", "value"), ["doc_id", "place"]).withColumn("value", F.translate("value", FIRST, NAME))
    consistent = (pairs.groupBy(*occurrence, "item_value").agg(F.min("value").alias("least"), F.max("value").alias("most"))
                  .groupBy(*occurrence).agg(F.min(F.col("least") == F.col("most")).alias("consistent"),
                                            F.max(F.col("least") != F.col("item_value")).alias("differs")))
    with_slots = filled.groupBy(*occurrence, "item_at").agg(F.when(F.max("length") == WINDOW, WINDOW - F.count(F.lit(1))).otherwise(0).alias("ordinary"))
    total = items.groupBy("item_id").agg(F.max(F.size("words") - size + 1).alias("windows"))
    counted = (found.select(*occurrence, "item_at")
               .join(with_slots, [*occurrence, "item_at"], "left")
               .join(consistent, occurrence, "left")
               .where(F.col("ordinary").isNull() | (F.col("consistent") & (~F.col("differs") | (F.col("ordinary") >= MIN_ORDINARY))))
               .groupBy("doc_id", "item_id", "item_at").agg(F.min(F.coalesce(F.col("ordinary").isNotNull() & F.col("differs"), F.lit(False))).alias("differs")))
    return (counted.groupBy("doc_id", "item_id")
            .agg(F.count(F.lit(1)).alias("matched"), F.max("differs").alias("reparameterised"))
            .join(total, "item_id").withColumn("share", F.col("matched") / F.col("windows"))
            .where(F.col("share") >= min_share)
            .select("doc_id", "item_id", "matched", "share", "reparameterised"))


def corpus_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that hold benchmark items, so that they stay out of training."""
    return find_leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows that hold no benchmark item, with all their columns; a null or repeated doc_id makes no difference."""
    # Equal texts hold the same items, so a text's hash says enough about its rows.
    rows = docs.select(hash_text(F.col("text")).alias("key"), F.struct("*").alias("row"))
    leaks = find_leaks(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark)
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")
