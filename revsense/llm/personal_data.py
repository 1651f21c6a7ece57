"""Finding personal data: fixed formats first, then unseen identifiers by their context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.corpus import ascii_lower, number_rows, read_corpus
from revsense.session import materialize, work_dir

# Possessive quantifiers and the look-behind change no match; they keep long runs
# without a match linear, and long matches off the stack.
_LOCAL = r"[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold before its format is searched for.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
KINDS = list(FORMATS)

#: An identifier of any kind: a run of letters, digits and joining marks with at least six digits.
IDENTIFIER = r"(?<![A-Za-z0-9._@+-])(?=[A-Za-z._@+-]*+(?:[0-9][A-Za-z._@+-]*+){6})(?:[._@+-]*+[A-Za-z0-9]++)++"
#: One written in blocks of digits, with single blanks or marks between them.
BLOCKS = r"(?<![A-Za-z0-9._@+-])(?<![0-9]\x20)(?=(?:[0-9][\x20._+-]?+){6})[0-9]++(?:[\x20._+-]?+[0-9]++(?![A-Za-z@]))++"
CONTEXT = 40

_SPAN = "struct<kind:string,start:int,end:int,value:string>"
_NO_SPANS = f"array<{_SPAN}>"


def _is_octet(part: Column) -> Column:
    part = F.ltrim(part, F.lit("0"))
    return (F.length(part) <= 3) & (F.concat(F.lit("0"), F.left(part, F.lit(3))).cast("int") <= 255)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), _is_octet)
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda x: x["kind"] == kind)


def _well_formed(kind: str) -> Column:
    return F.filter(kind, lambda x: _valid(kind, x["value"]))


def _spans(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """All matches with their places in code points, leftmost first and without overlap.

    Spark gives matches or the pieces between them, not places; a place is the
    summed length of all pieces and matches before it.
    """
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("out"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(F.coalesce(end, begin).alias("at"), F.when(piece["value"].isNull(), state["out"])
                        .otherwise(F.concat(state["out"], F.array(span))).alias("out"))

    return F.when(text.rlike(hint), F.aggregate(pieces, start, add, lambda state: state["out"])).otherwise(F.array().cast(_NO_SPANS))


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda x: (x["start"] < span["end"]) & (span["start"] < x["end"]))


def find_formats(docs: DataFrame) -> DataFrame:
    """Give each text its well-formed personal data and its other identifiers.

    Returns doc_id, text_key (a hash that tells rows with one doc_id apart),
    found (spans that pass their format's checks) and open (identifiers that
    touch none of them), the latter two with the words around them.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    for kind in KINDS:
        base = base.withColumn(kind, _spans(F.col("text"), kind, FORMATS[kind], _HINTS[kind]))
    base = base.select("doc_id", "text", "text_key", F.concat(*map(_well_formed, KINDS)).alias("found"),
                       _spans(F.col("text"), "open", IDENTIFIER, "[0-9]").alias("open"),
                       _spans(F.col("text"), "open", BLOCKS, r"[0-9]\x20[0-9]").alias("blocks"))
    base = base.withColumn("blocks", F.filter("blocks", lambda x: F.contains(x["value"], F.lit(" ")) & _apart(x, F.col("found"))))
    base = base.withColumn("open", F.concat("blocks", F.filter("open", lambda x: _apart(x, F.col("found")) & _apart(x, F.col("blocks")))))

    def around(x: Column) -> Column:
        left = F.substring(F.col("text"), F.greatest(x["start"] - CONTEXT, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT)))
        right = F.substring(F.col("text"), x["end"] + 1, F.lit(CONTEXT))
        return F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                        ascii_lower(F.regexp_extract(left, r"(\S+\s+\S+|\S+)\s*$", 1)).alias("left"),
                        ascii_lower(F.regexp_extract(right, r"^\s*(\S+)", 1)).alias("right"))

    return base.select("doc_id", "text_key", F.transform("found", around).alias("found"),
                       F.transform("open", around).alias("open"))


def discover(spans: DataFrame, rounds: int = 3, min_support: int = 8, min_confidence: float = 0.9) -> DataFrame:
    """Find identifiers in contexts that known personal data makes trustworthy.

    ``spans`` is the result of :func:`find_formats`. Instances (spans) and
    patterns (the words left of one, or the words on both sides of it) form a
    graph. What follows an instance says nothing alone: "today" comes after
    phone numbers and after dates. A pattern's confidence in a kind is the summed score of its
    instances of that kind, over that of all kinds plus one. Instances not yet
    known say nothing against it, however many there are. An open instance's
    score is that of its best pattern with enough support. Well-formed data scores 1 throughout, and
    scores spread for ``rounds`` rounds, so a found identifier can lend trust
    to its own contexts. Returns doc_id, text_key, kind, start, end.
    """
    folder = work_dir(spans.sparkSession, "contexts")
    one = spans.select("doc_id", "text_key", F.explode(F.concat("found", "open")).alias("x")).select("doc_id", "text_key", "x.*")
    frame = F.concat(F.regexp_extract("left", r"\S+\s*$", 0), F.lit(" _ "), "right")
    patterns = F.array(F.concat(F.lit("< "), "left"), F.when((F.col("left") != "") & (F.col("right") != ""), frame))
    links = materialize(one.distinct().select("doc_id", "text_key", "kind", "start", "end", F.explode(patterns).alias("pattern"))
                        .where("length(pattern) > 2"), f"{folder}/links")
    instance = ["doc_id", "text_key", "start", "end"]
    known = links.where("kind <> 'open'").select("pattern", "kind", F.lit(1.0).alias("score"))
    opened = links.where("kind = 'open'").drop("kind")
    scored = None
    for step in range(rounds):
        votes = known if scored is None else known.union(opened.join(scored, instance).select("pattern", "kind", "score"))
        sums = votes.groupBy("pattern", "kind").agg(F.sum("score").alias("sum"))
        trusted = (sums.join(sums.groupBy("pattern").agg(F.sum("sum").alias("all")), "pattern")
                   .withColumn("confidence", F.col("sum") / (F.col("all") + 1))
                   .where((F.col("sum") >= min_support) & (F.col("confidence") >= min_confidence)))
        best = F.max(F.struct("confidence", "kind")).alias("best")
        scored = materialize(opened.join(trusted, "pattern").groupBy(*instance).agg(best)
                             .select(*instance, "best.kind", F.col("best.confidence").alias("score")), f"{folder}/{step}")
    return scored.drop("score")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` joined by commas, by kind as listed and then by start."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda x: F.struct(F.array_position(order, x["kind"]).alias("k"), x["start"].alias("s"),
                                                  x["end"].alias("e"), x["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda x: F.concat_ws(
        ":", x["kind"], x["s"].cast("string"), x["e"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and identifiers in like contexts.

    Null texts count as empty; rows without a doc_id are searched for formats, but not by context; repeated rows are searched row by row; columns
    other than doc_id and text are not read. Places are code points, the end
    exclusive. Returns doc_id, text_key, the number of well-formed finds per
    kind, base_sha256 (over those), spans (all finds as text) and found (all
    finds as structs).
    """
    formats = materialize(find_formats(docs), work_dir(docs.sparkSession, "formats"))
    more = (discover(formats.where("size(found) + size(open) > 0")).groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    short = F.transform("found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    both = formats.join(more, ["doc_id", "text_key"], "left").withColumn("found", short)
    counts = [F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    every = F.concat("found", F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return both.select("doc_id", "text_key", *counts, F.sha2(_listed(F.col("found")), 256).alias("base_sha256"),
                       _listed(every).alias("spans"), every.alias("found"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace all personal data in the texts by its kind in angle brackets, all columns and rows kept, also those without a doc_id."""
    rows = number_rows(docs)
    finds = (find_personal_data(rows.select(F.col("key").alias("doc_id"), "row.text")).where("size(found) > 0")
             .select(F.col("doc_id").alias("key"), "found"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(state: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(x["start"] - state["at"], F.lit(0)))
        mask = F.when(x["start"] >= state["at"], F.concat(F.lit("<"), x["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.concat(state["out"], gap, mask).alias("out"))

    ordered = F.sort_array(F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    masked = F.aggregate(ordered, start, replace, lambda state: F.concat(state["out"], F.substr("text", state["at"] + 1)))
    text = F.when(F.col("found").isNull(), F.col("text")).otherwise(masked)
    # The finds grow with the corpus, so they are never broadcast.
    return rows.select("key", "row", "row.text").join(finds.hint("merge"), "key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the personal data in every document, so that it can be masked before training."""
    return find_personal_data(read_corpus(spark, tables_dir, "documents"))
