"""Keep or reject documents by a decision list learned from labelled statistics.

Every text is reduced to counts (words, symbols, repeated lines and windows, capitals). Sequential
covering then learns rules for bad documents: a rule grows by the threshold that separates best
among the documents it still covers, is pruned on documents held back from growing, and is kept if
it is precise there. What it covers is set aside and the next rule is learned. The ordered rules
become one Spark conditional expression over the counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.documents import bound, read_documents, stored, words
from tablesmith.sources.tables import read_table

#: Rows that rules are learned from at most: those whose doc_id has the smallest hashes.
LABELLED_ROWS = 20_000
MIN_PRECISION = 0.95
MIN_COVERED = 5
_BLANKS = " \t\n\x0b\x0c\r"


def _repeat_words(found: Column) -> Column:
    """Words that lie in three-word windows found twice or more in the array.

    Each window is one number, its hash with the last bits replaced by its position, so that
    sorting brings equal windows together and still tells where they stand.
    """
    def covered(w: Column, high: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(high).bitwiseOR(i.cast("long")))
        pairs = bound(F.sort_array(windows), lambda s: F.zip_with(
            s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(a.bitwiseXOR(b).bitwiseAND(high) == 0, F.array(a, b))))
        places = F.transform(F.flatten(F.array_compact(pairs)), lambda x: bound(
            x.bitwiseAND(F.bitwise_not(high)), lambda p: F.array(p, p + 1, p + 2)))
        return F.size(F.array_distinct(F.flatten(places)))

    def high_bits(w: Column) -> Column:
        """All bits but those that a position needs."""
        return -F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w) + F.lit(1)))).cast("long")

    return bound(found, lambda w: F.when(F.size(w) > 3, bound(high_bits(w), lambda high: covered(w, high))).otherwise(0))


def text_statistics(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns named in keys and the counts of every text; a NULL text counts like an empty one."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select(*keys, text.alias("text"), words(text).alias("w"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "")
    counts = {
        "n_words": F.size("w"), "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(F.col("w")),
        "n_capitals": F.regexp_count("text", F.lit(r"[A-Z]")), "n_marks": F.regexp_count("text", F.lit(r"[!?]")),
        "n_digits": F.regexp_count("text", F.lit(r"[0-9]")),
    }
    return found.select(*keys, *[c.cast("long").alias(k) for k, c in counts.items()])


#: What rules may test. Shares are 0 for a text without words.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words", "symbols": "n_symbols / n_words", "repeats": "n_repeat_words / n_words",
    "dup_lines": "n_dup_lines", "capitals": "n_capitals / word_chars", "marks": "n_marks / n_words",
    "digits": "n_digits / word_chars",
}


def _feature(name: str) -> Column:
    return F.coalesce(F.expr(FEATURES[name].replace("/ n_words", "/ nullif(n_words, 0)")
                             .replace("/ word_chars", "/ nullif(word_chars, 0)")).cast("double"), F.lit(0.0))


@dataclass(frozen=True)
class Test:
    """One threshold: the feature is above it, or not."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = _feature(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def _grown(rows: list[tuple[dict, bool]], thresholds: dict[str, list[float]]) -> list[Test]:
    """Add the test with the highest information gain until only bad rows are covered."""
    rule: list[Test] = []
    while any(not bad for _, bad in rows) and len(rule) < 4:
        total = sum(bad for _, bad in rows)
        before, best = math.log2(total / len(rows)) if total else 0.0, (0.0, None)
        for name, cuts in thresholds.items():
            ordered = sorted((r[name], bad) for r, bad in rows)
            n = bad_below = 0
            for cut in cuts:
                while n < len(ordered) and ordered[n][0] <= cut:
                    bad_below += ordered[n][1]
                    n += 1
                for above, hits, size in ((False, bad_below, n), (True, total - bad_below, len(ordered) - n)):
                    if hits and size < len(ordered):
                        best = max(best, (hits * (math.log2(hits / size) - before), Test(name, above, cut)),
                                   key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        rows = [(r, bad) for r, bad in rows if best[1].holds(r)]
    return rule


def learn_rules(rows: list[tuple[dict, bool]], min_precision: float = MIN_PRECISION) -> list[list[Test]]:
    """Ordered rules for bad rows, from (features, bad) pairs; every third row is held back to prune."""
    thresholds = {}
    for name in FEATURES if rows else ():
        values = sorted({r[name] for r, _ in rows})
        step = max(1, len(values) // 64)
        thresholds[name] = [(a + b) / 2 for a, b in zip(values[::step], values[step::step] or values[1:])]
    grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[list[Test]] = []
    while any(bad for _, bad in grow):
        def worth(rule: list[Test]) -> tuple[float, int]:
            hit = [bad for r, bad in prune if all(t.holds(r) for t in rule)]
            return (sum(hit) / len(hit) if hit else 0.0, sum(hit))

        rule = _grown(grow, thresholds)
        rule = max((rule[:i] for i in range(1, len(rule) + 1)), key=worth, default=[])
        precision, covered = worth(rule)
        if not rule or precision < min_precision or covered < MIN_COVERED:
            break
        rules.append(rule)
        grow, prune = ([x for x in part if not all(t.holds(x[0]) for t in rule)] for part in (grow, prune))
    return rules


def decision(rules: list[list[Test]]) -> Column:
    """The ordered rules as one conditional expression: false for rejected rows."""
    out = F.lit(True)
    for rule in reversed(rules):
        condition = F.lit(True)
        for test in rule:
            condition &= test.column()
        out = F.when(condition, F.lit(False)).otherwise(out)
    return out


def judge_documents(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS,
                    keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The counts of every document, whether it fails the fixed limits, and whether it is kept.

    docs needs ``doc_id`` and ``text``, labels ``doc_id`` and ``quality`` (1 good, 0 bad, NULL
    ignored); other columns are ignored. A document fails the fixed limits with under 50 words, or
    if more than half of them lie in repeated windows. Of the others those that no rule rejects are kept;
    without labels of both kinds there are no rules. Repeated rows are judged alike.
    keys names the columns that are returned with the counts, doc_id among them.
    """
    counted = stored(text_statistics(docs, keys), "text-statistics")
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = (counted.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
              .select((F.col("quality") == 0).alias("bad"), *[_feature(k).alias(k) for k in FEATURES]))
    rules = learn_rules([(r.asDict(), r.bad) for r in chosen.collect()])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & decision(rules))


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and the verdict of fixed limits and learned rules."""
    judged = judge_documents(read_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
