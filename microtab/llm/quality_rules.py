"""Learn readable quality rules from labelled documents and apply them.

Each document is reduced to a few statistics of its words and lines. A decision
list for low quality is learned by sequential covering: a rule grows one
threshold at a time, always the one that gains most, is pruned on documents
that it was not grown on, and then takes the documents that it covers out of
the search for the next. Thresholds are taken anew from the documents that a
growing rule still covers, so that it can close in on a rare kind. If a rule
fails, the search goes on from the next best beginning. The list becomes one
conditional expression.

Everything is a DataFrame expression. The search runs on counts of labelled
documents by statistic and interval, which Spark gathers; the driver sees a
few hundred numbers at a time, however many labels there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtab.llm.corpus import read_documents, save_table
from microtab.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Intervals that the values of a statistic are cut into.
INTERVALS = 32
#: Share of low quality that a rule needs among the documents that it was not grown on.
PRECISION = 0.8
#: Documents that a rule covers at least.
SUPPORT = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more."""

    def repeated(hashes: Column) -> Column:
        order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(order, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])), lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, zero, lambda a, x: F.struct(
            (a["n"] + x + 3 - F.greatest(x, a["end"])).alias("n"), (x + 3).alias("end")))["n"]

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    return _let(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(repeated(h))))


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols and repetitions of each row of ``docs``; a null text has none of them."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.select("doc_id", F.length(text).alias("length"), counts.alias("words"), of_lines.alias("lines"),
                       _without(text, BLANKS).cast("long").alias("word_chars"), _without(text, SYMBOLS).alias("no_symbols"),
                       _without(text, CAPITALS).alias("no_capitals"), _without(text, "!?").alias("no_marks")).select(
        "doc_id", "words.n_words", "word_chars", (F.col("length") - F.col("no_symbols")).cast("long").alias("n_symbols"),
        "lines.n_dup_lines", "words.n_repeat_words", "lines.n_lines",
        (F.col("length") - F.col("no_capitals")).alias("n_capitals"), (F.col("length") - F.col("no_marks")).alias("n_marks"))


def measures() -> dict[str, Column]:
    """What the rules may test: the length, and shares that do not depend on it."""
    words, chars, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    return {
        "n_words": F.col("n_words").cast("double"), "chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
        "dup_line_share": F.col("n_dup_lines") / lines, "repeat_word_share": F.col("n_repeat_words") / words,
        "capital_share": F.col("n_capitals") / chars, "marks_per_word": F.col("n_marks") / words,
    }


@dataclass(frozen=True)
class Condition:
    """``measure`` is above ``threshold``, or not above it."""

    measure: str
    threshold: float
    above: bool

    def holds(self, values: dict[str, Column]) -> Column:
        value = values[self.measure]
        return value > self.threshold if self.above else value <= self.threshold


def _all(conditions: list[Condition], values: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, (c.holds(values) for c in conditions), F.lit(True))


def _thresholds(rows: DataFrame) -> dict[str, list[float]]:
    """Quantiles of each measure over ``rows`` and over those of low quality."""
    shares = [i / INTERVALS for i in range(1, INTERVALS)]
    of_all = (F.percentile_approx(m, shares, 10_000).alias(m) for m in measures())
    of_low = (F.percentile_approx(F.when(F.col("low"), F.col(m)), shares, 10_000).alias(f"low_{m}") for m in measures())
    points = rows.agg(*of_all, *of_low).first()
    return {m: sorted({*(points[m] or []), *(points[f"low_{m}"] or [])}) for m in measures()}


def _next_condition(rows: DataFrame, failed: set[tuple[str, bool]]) -> Condition | None:
    """The threshold with the largest information gain for low quality over ``rows``, on no measure and side in ``failed``."""
    cuts = _thresholds(rows)
    interval = {m: reduce(lambda a, b: a + b, ((F.col(m) > c).cast("int") for c in at), F.lit(0)) for m, at in cuts.items()}
    pairs = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), i.alias("interval")) for m, i in interval.items())))
    counts = rows.select("low", pairs.alias("p")).groupBy("p.measure", "p.interval").agg(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("good")).collect()
    best, gain = None, 1e-9
    for measure, at in cuts.items():
        own = [r for r in counts if r.measure == measure]
        low, good = sum(r.low for r in own), sum(r.good for r in own)
        for i, cut in enumerate(at):
            over = [sum(getattr(r, c) for r in own if r.interval > i) for c in ("low", "good")]
            for above, (p, n) in ((True, over), (False, (low - over[0], good - over[1]))):
                if (measure, above) not in failed and p >= SUPPORT and (value := p * (math.log2(p / (p + n)) - math.log2(low / (low + good)))) > gain:
                    best, gain = Condition(measure, cut, above), value
    return best


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """An ordered list of rules, each a conjunction, for documents of low quality.

    Rows without a quality label are not learned from. Without labels of both
    kinds there are no rules.
    """
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") == 0).alias("low"))
    rows = save_table(
        statistics.join(known, "doc_id").select("low", (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow"), *(v.alias(m) for m, v in measures().items())), "labelled-statistics")
    columns = {m: F.col(m) for m in measures()}
    rules: list[list[Condition]] = []
    failed: set[tuple[str, bool]] = set()  # beginnings that led to no rule over the present rows
    while True:  # every rule takes rows away, and every failure a beginning
        rule: list[Condition] = []
        while found := _next_condition(rows.where("grow").where(_all(rule, columns)), set() if rule else failed):
            rule.append(found)
        if not rule:
            return rules
        prefixes = [_all(rule[:i + 1], columns) for i in range(len(rule))]
        tried = rows.where("NOT grow").agg(*(F.count_if(p & F.col("low")) for p in prefixes), *(F.count_if(p) for p in prefixes)).first()
        # Among many beginnings one may look good by chance, so that a later one has to prove itself on more documents.
        proof = SUPPORT / 2 if failed else 0
        worth = [(2 * tried[i] - tried[len(rule) + i]) / max(1, tried[len(rule) + i]) if tried[i] >= proof else -1 for i in range(len(rule))]
        size = worth.index(max(worth)) + 1
        if worth[size - 1] < 2 * PRECISION - 1:
            failed.add((rule[0].measure, rule[0].above))
            continue
        rules.append(rule[:size])
        rows = rows.where(~_all(rule[:size], columns))
        failed.clear()


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules as one conditional expression over text statistics: false at the first rule that holds, else true."""
    values, out = measures(), F.lit(True)
    for rule in reversed(rules):
        out = F.when(_all(rule, values), F.lit(False)).otherwise(out)
    return out


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether base limits and learned rules keep it."""
    statistics = save_table(text_statistics(read_documents(spark, folder)), "text-statistics")
    rules = learn_rules(statistics, read_table(spark, folder, "labels", ["doc_id", "quality"]))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
