"""Quality filtering by text statistics and a decision list learned from labels."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.corpus import BLANKS, UPPER, count_chars, read_corpus, words_of
from revsense.session import materialize, work_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5
FEATURES = ["repeated_share", "repeated_lines", "symbols_per_word", "chars_per_word",
            "capital_share", "marks_per_word", "distinct_share", "words_per_line", "digit_share"]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the word, line and repetition counts of ``text`` to ``doc_id``.

    All counting stays within a row, so no text is shuffled. A word is in a
    repeated window if its five-word window occurs at least twice in the text.
    The intermediate arrays are columns of their own, each read more than once
    by the next step, which keeps Spark from computing them again per element.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0)
    base = docs.select("doc_id", text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    counted = base.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        count_chars(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count_chars(F.col("text"), UPPER).alias("capitals"), count_chars(F.col("text"), "!?").alias("marks"),
        count_chars(F.col("text"), "0123456789").alias("digits"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))

    last = F.size("hashes") - WINDOW
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        *[F.get("hashes", i + k) for k in range(WINDOW)]))).otherwise(F.array().cast("array<bigint>"))
    hashed = counted.withColumn("windows", windows).withColumn("distinct_words", F.size(F.array_distinct("hashes")))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = hashed.drop("hashes").withColumn("ordered", ordered)
    twice = F.filter("ordered", lambda x, i: (x.h == F.get("ordered", i - 1).h) | (x.h == F.get("ordered", i + 1).h))
    starts = ordered.drop("windows").withColumn("starts", F.sort_array(F.transform(twice, lambda x: x.i)))
    covered = F.transform("starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    covered = F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("ordered", "starts")


def with_features(stats: DataFrame) -> DataFrame:
    """Add the ratios that rules may test; a text without words has 0 in each."""
    def ratio(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    parts = [("n_repeat_words", "n_words"), ("n_dup_lines", "n_lines"), ("n_symbols", "n_words"), ("word_chars", "n_words"),
             ("capitals", "word_chars"), ("marks", "n_words"), ("distinct_words", "n_words"), ("n_words", "n_lines"),
             ("digits", "word_chars")]
    return stats.withColumns({name: ratio(*pair) for name, pair in zip(FEATURES, parts, strict=True)})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.above else F.col(self.feature) < self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that marks a text as poor."""

    conditions: tuple[Condition, ...]
    poor: int
    good: int

    def column(self) -> Column:
        out = F.lit(True)
        for condition in self.conditions:
            out = out & condition.column()
        return out

    def __str__(self) -> str:
        return " and ".join(f"{c.feature} {'>=' if c.above else '<'} {c.threshold:.4g}" for c in self.conditions)


def _first_match(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional expression: the number of the first rule that holds."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        out = F.when(rule.column(), number).otherwise(out)
    return out


def _slot(feature: str, limits: list[float]) -> Column:
    """How many of the ascending limits the feature reaches."""
    at_most = F.array(*map(F.lit, limits)).cast("array<double>")
    return F.size(F.filter(at_most, lambda x: x <= F.col(feature)))


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_conditions: int = 3, min_poor: int = 5,
                min_precision: float = 0.9, cuts: int = 24) -> list[Rule]:
    """Learn rules for poor texts by sequential covering.

    ``labelled`` has doc_id, the features and ``quality`` (0 poor, 1 good;
    others are ignored). Two thirds of the rows grow a rule: each step adds
    the threshold test with the best information gain over the rows that the
    rule so far accepts. The other third prunes it: trailing tests go unless
    they raise precision there. Covered rows are set aside and the next rule
    is grown, until a rule is no longer precise enough. Every step is one
    grouped count over the labelled rows; only counts per feature and
    quantile reach the driver. Without both labels there are no rules.
    """
    rows = labelled.where("quality in (0, 1)")
    quantiles = [x / (cuts + 1) for x in range(1, cuts + 1)]
    found = rows.agg(*[F.percentile_approx(f, quantiles, 2000).alias(f) for f in FEATURES],
                     *[F.percentile_approx(F.when(F.col("quality") == 0, F.col(f)), quantiles, 2000).alias(f"{f}_poor")
                       for f in FEATURES]).first()
    limits = {f: sorted({*(found[f] or []), *(found[f"{f}_poor"] or [])}) for f in FEATURES}
    growing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0

    def counts(rules: list[Rule], conditions: list[Condition]) -> dict:
        """Poor and good rows per feature and quantile, for growing and for pruning."""
        left = rows.where(_first_match(rules).isNull()).where(Rule(tuple(conditions), 0, 0).column())
        slots = [F.struct(F.lit(f).alias("feature"), _slot(f, limits[f]).alias("slot")) for f in FEATURES]
        table = (left.select("quality", growing.alias("growing"), F.explode(F.array(*slots)).alias("at"))
                 .groupBy("at.feature", "at.slot", "growing")
                 .agg(F.sum(1 - F.col("quality")), F.sum("quality")).collect())
        return {(f, slot, grow): (poor, good) for f, slot, grow, poor, good in table}

    def tally(table: dict, grow: bool, feature: str, above: bool, slot: int) -> tuple[int, int]:
        cells = [v for (f, s, g), v in table.items() if f == feature and g == grow and (s >= slot) == above]
        return sum(p for p, _ in cells), sum(g for _, g in cells)

    def gain(poor: int, good: int, before: float) -> float:
        return poor * (math.log2(poor / (poor + good)) - before) if poor else 0.0

    rules: list[Rule] = []
    while len(rules) < max_rules:
        conditions, steps = [], []
        table = counts(rules, conditions)
        while len(conditions) < max_conditions:
            poor, good = tally(table, True, FEATURES[0], True, 0)
            if poor < min_poor or not good:
                break
            before = math.log2(poor / (poor + good))
            options = [(gain(*tally(table, True, f, above, slot), before), tally(table, True, f, above, slot)[0], f, above, slot)
                       for f in FEATURES for above in (True, False) for slot in range(1, len(limits[f]) + 1)]
            best = max((o for o in options if o[1] >= min_poor), default=(0,))
            if best[0] <= 1e-9:
                break
            _, _, feature, above, slot = best
            steps.append(tally(table, False, feature, above, slot))
            conditions.append(Condition(feature, above, limits[feature][slot - 1]))
            table = counts(rules, conditions)
        precision = [(poor + 1) / (poor + good + 2) for poor, good in steps]
        if not steps or max(precision) < min_precision - 1 / (sum(steps[precision.index(max(precision))]) + 2):
            break
        keep = precision.index(max(precision)) + 1
        rules.append(Rule(tuple(conditions[:keep]), *steps[keep - 1]))
    return rules


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 10, max_repeated_percent: int = 20) -> DataFrame:
    """Decide which documents to keep by fixed limits and a learned decision list.

    A text fails at once if it has fewer than ``min_words`` words or more than
    ``max_repeated_percent`` of them in repeated windows. The rest is kept
    unless a learned rule marks it as poor. Null texts count as empty;
    repeated rows are judged row by row; columns other than doc_id and text
    are not read. Returns doc_id, the counts, base_failed, kept and rule (the
    rule that rejected the text, in words).
    """
    folder = work_dir(docs.sparkSession, "quality")
    stats = materialize(with_features(text_statistics(docs.select("doc_id", "text"))), f"{folder}/statistics")
    quality = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = materialize(stats.select("doc_id", *FEATURES).join(quality, "doc_id"), f"{folder}/labelled")
    rules = learn_rules(labelled)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    named = F.get(F.array(*[F.lit(str(r)) for r in rules]).cast("array<string>"), _first_match(rules))
    return (stats.withColumn("base_failed", failed).withColumn("rule", F.when(~F.col("base_failed"), named))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def judge_corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or drop every document by its text statistics, with rules learned from the labels."""
    return judge_quality(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
