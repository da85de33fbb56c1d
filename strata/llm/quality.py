"""Quality filter: a decision list learned from labelled documents.

Each document is described by counts that Spark's own functions take from its
text. From the counts of labelled documents, rules are learned one after the
other. A rule is grown on two thirds of the documents, by adding the threshold
that best tells rejected from kept ones among those it covers, and pruned on
the rest, by dropping last conditions as long as that makes it more reliable.
What it covers is set aside, and the next rule is learned. The list is a chain
of conditions in a Spark expression that anyone can read and edit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import sampling
from strata.sources.tables import read_table

#: Labelled documents that the rules are learned from, at most about.
TRAINING_ROWS = 20_000
#: Thresholds tried for each measure.
STEPS = 32
#: A rule must reject bad documents at least so often on those it was not grown on.
RELIABLE = 0.7

_SPACE = r"[\x20\x09-\x0D]+"


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``counts``: n_words (runs of anything but white
    space), word_chars (characters in words), n_symbols (characters of
    #*$%&|<>), n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in three-word windows that occur again in the text).
    All are 0 for a null text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.withColumn("_w", F.filter(F.split(text, _SPACE), lambda w: w != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = parts.withColumns({"_lines": lines, "_windows": F.when(F.size("_w") >= 3, F.transform(
        F.sequence(F.lit(2), F.size("_w") - 1), lambda i: F.xxhash64(F.get("_w", i - 2), F.get("_w", i - 1), F.get("_w", i)))).otherwise(F.array().cast("array<bigint>"))})
    order = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    parts = parts.withColumn("_order", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), order))

    def again(x: Column, k: Column) -> Column:
        return F.coalesce(x["h"] == F.get("_order", k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("_order", k + 1)["h"], F.lit(False))

    places = F.sort_array(F.filter(F.transform("_order", lambda x, k: F.when(again(x, k), x["i"])), lambda i: i.isNotNull()))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    counts = F.struct(
        F.size("_w").cast("long").alias("n_words"), F.char_length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # As a generator's output, the counts are taken once for each row, before any filter that uses them.
    return parts.drop("counts").select("*", F.explode(F.array(counts)).alias("counts")).drop("_w", "_lines", "_windows", "_order")


def measures(counts: Column) -> dict[str, Column]:
    """What rules may test: the number of words, and shares that do not depend
    on a text's length."""
    words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "n_words": counts["n_words"].cast("double"), "word_length": counts["word_chars"] / words, "symbols_per_word": counts["n_symbols"] / words,
        "dup_lines_per_word": counts["n_dup_lines"] / words, "repeat_share": counts["n_repeat_words"] / words}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.measure] > self.threshold) == self.above

    def column(self, values: dict[str, Column]) -> Column:
        value = values[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _counts(rows: list[dict]) -> tuple[int, int]:
    bad = sum(r["bad"] * r["n"] for r in rows)
    return bad, sum(r["n"] for r in rows) - bad


def _grow(rows: list[dict], thresholds: dict[str, list[float]]) -> Rule:
    """Adds the condition with the largest information gain until the rule
    covers bad documents only, or none helps."""
    rule: list[Condition] = []
    bad, good = _counts(rows)
    while good and bad:
        now, best = math.log2(bad / (bad + good)), (0.0, None)
        for measure, steps in thresholds.items():
            ordered, at, low = sorted(rows, key=lambda r: r[measure]), 0, [0, 0]
            for step in steps:
                while at < len(ordered) and ordered[at][measure] <= step:
                    low[0] += ordered[at]["bad"] * ordered[at]["n"]
                    low[1] += (1 - ordered[at]["bad"]) * ordered[at]["n"]
                    at += 1
                for above, b, g in ((False, *low), (True, bad - low[0], good - low[1])):
                    gain = b * (math.log2(b / (b + g)) - now) if b else 0.0
                    if gain > best[0] + 1e-9:
                        best = gain, Condition(measure, above, step)
        if best[1] is None:
            break
        rule.append(_halfway(best[1], rows))
        rows = [r for r in rows if best[1].holds(r)]
        bad, good = _counts(rows)
    return tuple(rule)


def _halfway(condition: Condition, rows: list[dict]) -> Condition:
    """The condition with its threshold halfway to the next value seen, as far
    from either side as the rows allow."""
    above = min((r[condition.measure] for r in rows if r[condition.measure] > condition.threshold), default=condition.threshold)
    return replace(condition, threshold=(condition.threshold + above) / 2)


def _prune(rule: Rule, rows: list[dict]) -> tuple[Rule, float]:
    """The first conditions of the rule that are most reliable on other rows."""
    best: tuple[Rule, float] = ((), 0.0)
    for length in range(1, len(rule) + 1):
        rows = [r for r in rows if rule[length - 1].holds(r)]
        bad, good = _counts(rows)
        worth = (bad + 1) / (bad + good + 2)
        if worth > best[1] + 1e-9:
            best = rule[:length], worth
    return best


def learn_rules(statistics: list[dict], thresholds: dict[str, list[float]]) -> list[Rule]:
    """Rules that reject bad documents. ``statistics`` has, for each mix of
    measures, bad (0 or 1), part (0 to 2; rules are pruned on 0) and n, the
    number of such documents."""
    rules: list[Rule] = []
    rows = statistics
    while True:
        rule, worth = _prune(_grow([r for r in rows if r["part"]], thresholds), [r for r in rows if not r["part"]])
        left = [r for r in rows if not all(c.holds(r) for c in rule)]
        if not rule or worth < RELIABLE or len(left) == len(rows):
            return rules
        rules.append(rule)
        rows = left


def fit_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learns rules from the texts of ``docs`` with their ``quality`` in
    ``labels``, from about ``rows`` of them at most. Null labels are left out;
    without any label there are no rules, which keeps everything."""
    chosen = text_counts(sampling.labelled_texts(docs, labels.where(F.col("quality").isNotNull()).select(key, "quality"), key, rows))
    values = measures(F.col("counts"))
    table = chosen.select((F.col("quality") == 0).cast("int").alias("bad"), F.pmod(F.xxhash64(key), F.lit(3)).alias("part"), *[
        F.round(value, 3).alias(name) for name, value in values.items()]).groupBy("bad", "part", *values).agg(F.count("*").alias("n"))
    statistics = [r.asDict() for r in table.collect()]
    thresholds = {}
    for name in values:
        ordered = sorted(r[name] for r in statistics)
        thresholds[name] = sorted({ordered[k * len(ordered) // STEPS] for k in range(STEPS)}) if ordered else []
    return learn_rules(statistics, thresholds)


def verdict(counts: Column, rules: list[Rule]) -> Column:
    """The name of the first rule that covers a document, or null: an ordered
    chain of conditions."""
    values, chain = measures(counts), F.lit(None).cast("string")
    for k, rule in reversed(list(enumerate(rules, 1))):
        covered = F.lit(True)
        for condition in rule:
            covered = covered & condition.column(values)
        chain = F.when(covered, F.lit(f"rule {k}")).otherwise(chain)
    return chain


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with the columns counts, base_failed (under 50 words, or more
    than half of them in repeated windows), rejected_by (the rule, if any) and
    kept."""
    counted = text_counts(docs)
    counts = F.col("counts")
    failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    judged = counted.withColumns({"base_failed": failed, "rejected_by": verdict(counts, rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every document and whether it is kept, by rules learned
    from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return judge(docs, rules).select("doc_id", "counts.*", "base_failed", "kept", "rejected_by")
