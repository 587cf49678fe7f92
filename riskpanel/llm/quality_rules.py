"""Quality rules: fixed checks, and a decision list learned from labelled documents.

The list is grown by sequential covering.  Each rule is a conjunction of
thresholds on text statistics that singles out bad documents: it grows on two
thirds of the labelled rows, one condition at a time, and is pruned on the
rest.  Rows that a rule covers are set aside before the next one.  The result
is an ordered Spark conditional expression.  All counts behind a choice are
one grouped aggregate; the driver sees counts by statistic and threshold only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.text import SPACES, let, words
from riskpanel.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 3

#: Statistics that the learned rules may use, each from the counts of :func:`text_counts`.
STATISTICS = {
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / word_chars",
    "word_length": "word_chars / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
}


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(listed: Column) -> Column:
    """Words inside windows that occur twice or more, each counted once."""
    last = F.size(listed) - WINDOW
    window = lambda i: F.xxhash64(*[F.get(listed, i + k) for k in range(WINDOW)])
    hashes = F.transform(F.sequence(F.lit(0), last), window)

    def repeats(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(all_: Column) -> Column:
            equal = lambda x, j: F.coalesce(F.get(all_, j)["h"] == x.h, F.lit(False))
            hit = F.filter(all_, lambda x, j: equal(x, j - 1) | equal(x, j + 1))
            starts = F.sort_array(F.transform(hit, lambda x: x.i))
            begin = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
            step = lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(WINDOW), i - a["last"])).alias("n"))
            return F.aggregate(starts, begin, step, lambda a: a.n)

        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(placed, twice)).otherwise(0)

    return F.when(last > 0, let(hashes, repeats)).otherwise(0).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, by doc_id; a null text counts as empty."""
    body = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))

    def counts(x: Column) -> Column:
        lines = F.filter(F.split(x.body, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
        line_counts = let(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("n"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("dup")))
        return F.struct(
            F.size(x.words).cast("long").alias("n_words"),
            (F.length(x.body) - _count_of(x.body, SPACES)).cast("long").alias("word_chars"),
            _count_of(x.body, SYMBOLS).alias("n_symbols"),
            line_counts.alias("lines"),
            _repeated_words(x.words).alias("n_repeat_words"),
            F.size(F.array_distinct(x.words)).cast("long").alias("n_distinct_words"),
            _count_of(x.body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
            _count_of(x.body, "!?").alias("n_marks"),
        )

    found = body.select("doc_id", let(F.struct("body", words(F.col("body")).alias("words")), counts).alias("c"))
    plain = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_distinct_words", "n_capitals", "n_marks")
    return found.select("doc_id", *[f"c.{c}" for c in plain], F.col("c.lines.n").alias("n_lines"), F.col("c.lines.dup").alias("n_dup_lines"))


@dataclass(frozen=True)
class Condition:
    """One threshold on a statistic; a statistic that is null meets no condition."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return F.coalesce(value > self.threshold if self.above else value <= self.threshold, F.lit(False))


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _counts_by_threshold(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """(bad, good) rows that meet each single condition, from one aggregate over (statistic, range, label)."""
    place = lambda s: F.size(F.filter(F.array(*map(F.lit, cuts[s])), lambda c: c < F.col(s)))
    ranges = F.array(*[F.struct(F.lit(s).alias("s"), place(s).alias("r")) for s in cuts])
    counted = rows.select("bad", F.explode(ranges).alias("x")).groupBy("x.s", "x.r", "bad").count().collect()
    table: dict[str, dict[tuple[int, bool], int]] = {s: {} for s in cuts}
    for row in counted:
        if row.r >= 0:
            table[row.s][row.r, row.bad] = row["count"]
    out = {}
    for s, listed in cuts.items():
        for i, threshold in enumerate(listed):
            for above in (True, False):
                total = lambda bad: sum(n for (r, b), n in table[s].items() if b == bad and (r > i) == above)
                out[Condition(s, above, threshold)] = (total(True), total(False))
    return out


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> Rule:
    """Adds the condition with the largest information gain until no good row is covered."""
    start = {r.bad: r["count"] for r in rows.groupBy("bad").count().collect()}
    bad, good, rule = start.get(True, 0), start.get(False, 0), ()
    while bad and good and len(rule) < most:
        before, scored = math.log2(bad / (bad + good)), []
        for condition, (p, n) in _counts_by_threshold(rows.where(covers(rule)), cuts).items():
            if p:
                scored.append((p * (math.log2(p / (p + n)) - before), -len(scored), condition, p, n))
        gain, _, condition, p, n = max(scored, default=(0, 0, None, 0, 0))
        if gain <= 0:
            break
        rule, bad, good = (*rule, condition), p, n
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float, int]:
    """The beginning of the rule with the best margin on fresh rows, its precision and the bad rows it finds."""
    heads = [rule[: k + 1] for k in range(len(rule))]
    sums = [F.count_if(covers(h) & (F.col("bad") == b)) for h in heads for b in (True, False)]
    row = list(rows.agg(*sums).first())
    scored = [(*row[2 * k : 2 * k + 2], head) for k, head in enumerate(heads)]
    p, n, best = max(scored, key=lambda x: ((x[0] - x[1]) / max(1, x[0] + x[1]), x[0], -len(x[2])))
    return best, p / max(1, p + n), p


def learn_rules(labelled: DataFrame, rules: int = 8, conditions: int = 3, thresholds: int = 24, precision: float = 0.9) -> list[Rule]:
    """Learns rules for bad documents from rows of ``doc_id``, ``bad`` and the statistics, in the order they apply.

    A rule that finds no bad row or is right less often than ``precision`` on
    the pruning rows ends the search.  Without labels of both kinds there are
    no rules.
    """
    steps = [(i + 0.5) / thresholds for i in range(thresholds)]
    found = labelled.groupBy("bad").agg(*[F.percentile_approx(s, steps, 10_000).alias(s) for s in STATISTICS]).collect()
    cuts = {s: sorted({v for row in found for v in row[s] or []}) for s in STATISTICS}
    cuts = {s: listed for s, listed in cuts.items() if listed}
    rest, learned = labelled, []
    fresh = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    while cuts and len(learned) < rules:
        rule = _grow(rest.where(~fresh), cuts, conditions)
        if not rule:
            break
        rule, right, n = _prune(rest.where(fresh), rule)
        if not n or right < precision:
            break
        learned.append(rule)
        rest = rest.where(~covers(rule))
    return learned


def verdict(rules: list[Rule]) -> Column:
    """The decision list as a conditional expression: the number of the first rule that rejects a row, from 1, or null."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(covers(rule), F.lit(number)).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether the fixed checks fail, and whether it is kept.

    Reads ``doc_id`` and ``text`` of the documents and ``doc_id`` and
    ``quality`` (0 is bad) of the labels; other columns are ignored, as are
    labels that are null.  The fixed checks ask for 50 words and for at most
    half of the words in repeated windows.  ``rule`` is the learned rule that
    rejects the document, if any.
    """
    counts = materialize(text_counts(docs), "text-counts")
    measured = counts.select("*", *[F.expr(f"try_divide({e.replace(' / ', ', ')})").alias(s) for s, e in STATISTICS.items()])
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
    labelled = materialize(measured.join(known, "doc_id").select("doc_id", "bad", *STATISTICS), "labelled-counts")
    rules = learn_rules(labelled)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & verdict(rules).isNull()).alias("kept"), verdict(rules).alias("rule"),
    )
