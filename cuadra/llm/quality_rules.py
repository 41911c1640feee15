"""Reject poor documents by a decision list learned from labelled ones."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.arrays import bind
from cuadra.session import checkpoint

SPACES = r"[\x20\x09-\x0D]+"
# Labelled documents that a list is learned from at most; they are drawn by a
# hash of their id, so the draw is the same each time.
SAMPLE_ROWS = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 3
LEAST_PRECISION = 0.95
LEAST_COVERED = 5
_CUTS = [i / 32 for i in range(1, 32)]

# What rules may test: shares and lengths that don't depend on a text's size.
MEASURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(text: Column) -> Column:
    """Counts over a whole text as one struct of longs, all zero for null and blank texts.

    ``n_words`` (separated by ASCII white space), ``word_chars`` (code points
    in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_marks`` (ASCII
    punctuation), ``n_upper``, ``n_digits``, ``n_lines`` (with a word),
    ``n_dup_lines`` (of these, equal to an earlier one) and
    ``n_repeat_words`` (in runs of five words that the text holds twice or
    more, the first time included).
    """
    def count(body: Column, characters: str) -> Column:
        return F.char_length(body) - F.char_length(F.regexp_replace(body, characters, ""))

    def counted(body: Column) -> Column:
        lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        words = F.array_remove(F.split(body, SPACES, -1), "")
        return bind(F.struct(words.alias("words"), lines.alias("lines")), lambda t: F.struct(*[
            n.cast("long").alias(name) for name, n in {
                "n_words": F.size(t["words"]),
                "word_chars": F.char_length(F.regexp_replace(body, SPACES, "")),
                "n_symbols": count(body, r"[#*$%&|<>]+"),
                "n_marks": count(body, r"\p{Punct}+"),
                "n_upper": count(body, r"\p{Lu}+"),
                "n_digits": count(body, r"[0-9]+"),
                "n_lines": F.size(t["lines"]),
                "n_dup_lines": F.size(t["lines"]) - F.size(F.array_distinct(t["lines"])),
                "n_repeat_words": _repeated_words(t["words"]),
            }.items()]))

    return bind(F.coalesce(text, F.lit("")), counted)


def _repeated_words(words: Column, run: int = 5) -> Column:
    """Words inside runs of ``run`` words that occur more than once."""
    def repeated(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = bind(ordered, lambda s: F.filter(s, lambda e, i: F.coalesce(
            e["h"] == F.get(s, i + 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(s, i - 1)["h"], F.lit(False))))
        places = F.array_sort(F.transform(twice, lambda e: e["at"]))
        covered = bind(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(run), F.coalesce(F.get(p, i + 1) - at, F.lit(run)))),
            F.lit(0), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - run)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(run)]))
    return F.when(F.size(words) > run, bind(hashes, repeated)).otherwise(0)


def breaks_base_rules(stats: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated runs."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    """``measure`` at least (``above``) or below ``cut``."""

    measure: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.col("measures")[self.measure]
        return value >= self.cut if self.above else value < self.cut


Rule = tuple[Condition, ...]


def decide(rules: list[Rule], measured: DataFrame) -> DataFrame:
    """Add ``rule``: the number of the first rule that a row of measures meets, else null."""
    cases = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        cases = F.when(_all(rule), F.lit(number)).otherwise(cases)
    return measured.withColumn("rule", cases)


def _all(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in rule), F.lit(True))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``stats``, as ``text_statistics`` gives them, and ``measures``, a struct of MEASURES (0 for 0/0)."""
    counted = docs.withColumn("stats", text_statistics(F.col(text_col)))
    return counted.withColumn("measures", F.struct(*[
        F.coalesce(F.try_divide(F.col("stats")[above], F.col("stats")[below]), F.lit(0.0)).alias(name)
        for name, (above, below) in MEASURES.items()]))


def learn_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                good: str = "quality", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn an ordered list of rules that recognise documents labelled poor.

    ``labels`` has ``id_col`` and ``good`` (1 or 0; rows with nulls don't
    count). Sequential covering: each rule grows by the threshold that best
    separates poor from good among the documents no earlier rule covers, is
    pruned on the third of the sample that it did not grow on, and is kept if
    at least LEAST_PRECISION of what it covers there is poor. Learning stops
    at the first rule that fails. Without poor or good examples the list is
    empty, and so nothing is rejected.
    """
    drawn = (labels.select(F.col(id_col).alias("_id"), (F.col(good) == 0).alias("poor")).dropna()
             .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    examples = texts.join(F.broadcast(drawn), F.col("_doc") == F.col("_id")).select("_id", "poor", "_text")
    sample = checkpoint(with_measures(examples, "_text").select("poor", "measures", (
        F.pmod(F.xxhash64("_id", F.lit("prune")), F.lit(3)) == 0).alias("held")))
    quantiles = sample.select("measures.*").approxQuantile(list(MEASURES), _CUTS, 0.001)
    # The least cut tells texts that have any of what is measured from those that have none.
    cuts = {m: sorted({1e-9, *values}) for m, values in zip(MEASURES, quantiles)}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = decide(rules, sample).filter("rule IS NULL").drop("rule")
        rule = _prune(_grow(left.filter("NOT held"), cuts), left.filter("held"))
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the threshold with the largest information gain until only poor documents are covered."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        steps = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _step(F.col("measures")[m], values).alias("step"))
                                    for m, values in cuts.items() if values]))
        counts = (rows.filter(_all(rule)).select("poor", steps.alias("s")).groupBy("s.measure", "s.step")
                  .agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect())
        first = counts[0].measure if counts else None
        poor, good = (sum(r[k] for r in counts if r.measure == first) for k in ("poor", "good"))
        if not poor or not good:
            break
        best = (0.0, None)
        for measure, values in cuts.items():
            of = [r for r in counts if r.measure == measure]
            for i, cut in enumerate(values, 1):
                for above in (True, False):
                    inside = [r for r in of if (r.step >= i) == above]
                    p, n = sum(r.poor for r in inside), sum(r.good for r in inside)
                    gain = p * (log2(p / (p + n)) - log2(poor / (poor + good))) if p >= LEAST_COVERED else 0.0
                    best = max(best, (gain, Condition(measure, above, cut)), key=lambda b: b[0])
        if best[1] is None:
            break
        rule = (*rule, best[1])
    return rule


def _step(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: value >= cut))


def _prune(rule: Rule, rows: DataFrame) -> Rule:
    """The beginning of a rule that does best on held-back rows, or nothing if none is precise enough."""
    if not rule:
        return ()
    counts = rows.agg(*[F.count_if(_all(rule[:n]) & (F.col("poor") == poor)).alias(f"n{n}_{poor}")
                        for n in range(1, len(rule) + 1) for poor in (True, False)]).first()
    best: tuple[float, Rule] = (0.0, ())
    for n in range(1, len(rule) + 1):
        p, g = counts[f"n{n}_True"], counts[f"n{n}_False"]
        if p >= LEAST_COVERED and p >= LEAST_PRECISION * (p + g):
            best = max(best, ((p - g) / (p + g) * p, rule[:n]), key=lambda b: b[0])
    return best[1]


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """Add ``stats``, ``base_failed``, ``rule`` (first learned rule met, else null) and ``kept``.

    A document is kept if it passes the base rules and meets no learned rule.
    Null and blank texts fail the base rules. Columns of those names are
    replaced (and ``measures`` dropped), all others stay.
    """
    judged = decide(rules, with_measures(docs, text_col))
    failed = breaks_base_rules(F.col("stats"))
    return (judged.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("rule").isNull())
            .drop("measures"))
