"""Quality rules: a decision list learned from labelled text statistics.

``text_statistics`` measures every text with built-in functions. ``learn_decision_list``
covers the low-quality class sequentially: it grows a conjunction of thresholds one
condition at a time, prunes it on held-out rows, sets the rows it covers aside and goes on
to the next rule. ``decision`` turns the list into one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import keep, let, words
from tessera.sources.tables import read_dataset_table

#: Name of each feature and its value as an expression over the columns of ``text_statistics``.
#: A text without words has no ratios, so no rule on one applies to it.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_chars": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "dup_lines_per_line": "try_divide(n_dup_lines, n_lines)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
}


@dataclass(frozen=True)
class Condition:
    """``feature <= cut`` if ``below``, else ``feature > cut``."""

    feature: str
    below: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value <= F.lit(self.cut) if self.below else value > F.lit(self.cut)

    def __str__(self) -> str:
        return f"{self.feature} {'<=' if self.below else '>'} {self.cut:g}"


Rule = tuple[Condition, ...]


def _repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more in ``tokens``.

    Sorted by their hashes, equal windows are neighbours; their positions say which words
    they cover.
    """
    windows = F.slice(
        F.transform(
            tokens,
            lambda w, i: F.struct(F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("hash"), i.alias("at")),
        ),
        F.lit(1),
        F.greatest(F.size(tokens) - 2, F.lit(0)),
    )
    repeated = let(
        F.sort_array(windows),
        lambda s: F.filter(
            s, lambda v, j: (v["hash"] == F.get(s, j + 1)["hash"]) | (v["hash"] == F.get(s, j - 1)["hash"])
        ),
    )
    covered = F.flatten(F.transform(repeated, lambda v: F.array(v["at"], v["at"] + 1, v["at"] + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def text_statistics(docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns and the statistics of every text, as longs.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier
    one; ``n_repeat_words``, words in three-word windows found twice or more in the text.
    Null, empty and blank texts have zero throughout. Other columns are dropped.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        *carry,
        words(F.col(text)).alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    return split.select(
        *carry,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("_words")).alias("n_repeat_words"),
    )


def fails_base_rules() -> Column:
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _matches(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def _cuts(rows: DataFrame, bins: int) -> dict[str, list[float]]:
    """Cuts halfway between neighbouring quantiles of every feature, taken by class."""
    shares = [i / bins for i in range(bins + 1)]
    got = (
        rows.groupBy("bad")
        .agg(*(F.percentile_approx(F.expr(e), shares, 10_000).alias(f) for f, e in FEATURES.items()))
        .collect()
    )
    seen = {f: sorted({v for row in got for v in row[f] or ()}) for f in FEATURES}
    return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in seen.items()}


def _counts_by_cut(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[str, list[tuple[int, int]]]:
    """For every feature, (bad, good) rows whose value first fits under each cut."""

    def slot(feature: str) -> Column:
        value = F.expr(FEATURES[feature])
        lower = F.size(F.filter(F.lit(cuts[feature]), lambda cut: cut < value))
        return F.struct(F.lit(feature).alias("feature"), lower.alias("slot"))

    if not any(cuts.values()):
        return {f: [(0, 0)] for f in cuts}
    each = F.explode(F.array(*(slot(f) for f in FEATURES if cuts[f]))).alias("at")
    got = rows.select("bad", each).groupBy("at").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    table = {f: [(0, 0)] * (len(c) + 1) for f, c in cuts.items()}
    for row in got.collect():
        table[row["at"]["feature"]][row["at"]["slot"]] = (row["bad"], row["good"])
    return table


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], least: int) -> tuple[Condition, int, int] | None:
    """The condition with the largest information gain over ``rows``, with what it covers."""
    table = _counts_by_cut(rows, cuts)
    bad, good = (max(sum(x[i] for x in slots) for slots in table.values()) for i in (0, 1))
    if bad < least or not good:
        return None
    base, best = math.log2(bad / (bad + good)), None
    for feature, slots in sorted(table.items()):
        under_bad = under_good = 0
        for cut, (b, g) in zip(cuts[feature], slots):
            under_bad, under_good = under_bad + b, under_good + g
            for below, p, n in ((True, under_bad, under_good), (False, bad - under_bad, good - under_good)):
                if p < least:
                    continue
                gain = p * (math.log2(p / (p + n)) - base)
                if gain > 1e-9 and (best is None or gain > best[0]):
                    best = (gain, Condition(feature, below, cut), p, n)
    return best and best[1:]


def _prune(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The prefix of ``rule`` that separates the held-out ``rows`` best, and what it covers."""
    prefixes = [rule[: i + 1] for i in range(len(rule))]
    got = rows.agg(
        *(F.count_if(_matches(p) & F.col("bad")).alias(f"b{i}") for i, p in enumerate(prefixes)),
        *(F.count_if(_matches(p) & ~F.col("bad")).alias(f"g{i}") for i, p in enumerate(prefixes)),
    ).first()
    scored = [(got[f"b{i}"], got[f"g{i}"], p) for i, p in enumerate(prefixes)]
    bad, good, best = max(scored, key=lambda x: ((x[0] - x[1]) / max(1, x[0] + x[1]), x[0], -len(x[2])))
    return best, bad, good


def learn_decision_list(
    labelled: DataFrame,
    max_rules: int = 8,
    max_conditions: int = 3,
    bins: int = 32,
    least_covered: int = 5,
    least_precision: float = 0.95,
    seed: int = 42,
) -> list[Rule]:
    """Ordered rules that pick out the rows with ``bad`` true.

    ``labelled`` has the statistics, ``bad`` and ``doc_id``; rows with a null ``bad`` or
    without words are left out. Every labelled row counts: two thirds grow the rules, one
    third (by hash of ``doc_id``) prunes them. Each step is one aggregation whose result has
    a row per feature and cut, so the driver sees counts, never documents. A rule enters the
    list if at least ``least_precision`` of the held-out rows it covers are bad. Without
    labelled rows of both kinds the list is empty.
    """
    rows = labelled.where(F.col("bad").isNotNull() & (F.col("n_words") > 0))
    held = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(seed)), F.lit(3)) == 0
    grow, test = rows.where(~held), rows.where(held)
    cuts, rules = _cuts(grow, bins), []
    while len(rules) < max_rules:
        rule: Rule = ()
        inside = grow
        while len(rule) < max_conditions:
            found = _best_condition(inside, cuts, least_covered)
            if found is None:
                break
            rule += (found[0],)
            inside = inside.where(found[0].column())
            if not found[2]:
                break
        if not rule:
            break
        rule, bad, good = _prune(rule, test)
        if bad < max(1, least_covered // 2) or bad < least_precision * (bad + good):
            break
        rules.append(rule)
        grow, test = grow.where(~_matches(rule)), test.where(~_matches(rule))
    return rules


def decision(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a row of statistics meets, null if none."""
    if not rules:
        return F.lit(None).cast("int")
    chain = F.when(_matches(rules[0]), F.lit(1))
    for number, rule in enumerate(rules[1:], 2):
        chain = chain.when(_matches(rule), F.lit(number))
    return chain


def judge_quality(docs: DataFrame, labels: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Statistics of every document, ``base_failed``, ``rule`` (the learned rule it meets) and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (0 for poor texts). Rules are learned from the
    labelled documents that pass the base rules. A document is kept if it passes the base
    rules and meets no learned one. Every input row gives a row, repeated ids included;
    labels of an id that has several count once, as poor if any says so. ``carry`` names the
    columns of ``docs`` to pass on, ``doc_id`` among them.
    """
    stats = keep(
        text_statistics(docs, carry=carry).withColumn("base_failed", fails_base_rules()), "text-statistics"
    )
    verdicts = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    measured = stats.where(~F.col("base_failed")).drop(*(c for c in carry if c != "doc_id"))
    labelled = keep(measured.join(verdicts, "doc_id"), "labelled-statistics")
    judged = stats.withColumn("rule", decision(learn_decision_list(labelled)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, all columns as they were."""
    judged = judge_quality(docs.withColumn("_row", F.struct("*")), labels, carry=("doc_id", "_row"))
    return judged.where("kept").select("_row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict on every document of the dataset, by rules learned from its labels."""
    return judge_quality(
        read_dataset_table(spark, sf_dir, "documents"), read_dataset_table(spark, sf_dir, "labels")
    )
