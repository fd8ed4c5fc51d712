"""Quality rules, run as a short-circuit cascade in order of rejections per unit of cost.

A *signal* is a count computed from a text, and a *rule* is a predicate on signals. The cascade is a
single ``CASE`` expression, so once a rule rejects a document, the signals of later rules are not
computed. The order is planned on a sample and affects only cost, never which documents pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from tickbell.llm.expressions import WORD_PATTERN, bind_once, extract_words
from tickbell.session import cached

SAMPLE_ROWS = 2_000
PHRASE_WORDS = 3
# Time differences below this are scheduling noise.
_MIN_SECONDS = 0.005


def _count_duplicate_lines(text: Column, _: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(lines, lambda values: size(values) - size(array_distinct(values)))


def _count_repeated_words(_: Column, words: Column) -> Column:
    """Count words in repeated n-grams, sorting position-suffixed n-grams so duplicates are adjacent."""

    def build_entry(pos: Column) -> Column:
        return concat_ws(" ", *(words[pos + i] for i in range(PHRASE_WORDS)), pos)

    def count_covered_words(entries: Column) -> Column:
        def matches_next(entry: Column, i: Column) -> Column:
            ngram = concat(substring_index(entry, " ", PHRASE_WORDS), lit(" "))
            return get(entries, i + 1).startswith(ngram)

        def get_positions(entry: Column) -> Column:
            start = substring_index(entry, " ", -1).cast("int")
            return sequence(start, start + PHRASE_WORDS - 1)

        duplicates = F.filter(
            sequence(lit(0), last_idx), lambda i: matches_next(entries[i], i)
        )
        covered = transform(
            duplicates,
            lambda i: concat(get_positions(entries[i]), get_positions(entries[i + 1])),
        )
        return size(array_distinct(flatten(covered)))

    last_idx = size(words) - PHRASE_WORDS
    sorted_entries = sort_array(transform(sequence(lit(0), last_idx), build_entry))
    return when(last_idx > 0, bind_once(sorted_entries, count_covered_words)).otherwise(
        0
    )


def _match_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: regexp_count(text, lit(pattern))


# Each signal as a function of a text and its words.
SIGNALS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: size(words),
    "word_chars": lambda _, words: length(array_join(words, "")),
    "n_symbols": _match_counter("[#*$%&|<>]"),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_shouted_words": _match_counter(r"\p{Lu}{2}\S*"),
    "n_letterless_words": _match_counter(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. ``rejects`` receives ``text`` and every signal, keyed by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleStats:
    """A rule's rejection rate and runtime in seconds, measured on the sample."""

    rule: QualityRule
    selectivity: float
    seconds: float


TOO_SHORT = QualityRule("too_short", lambda s: s["n_words"] < 50)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", lambda s: 2 * s["n_repeat_words"] > s["n_words"]
)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "repeated_lines",
        lambda s: 2 * s["n_dup_lines"] > size(split(s["text"], r"\n\s*")),
    ),
    QualityRule("symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    QualityRule("shouting", lambda s: 2 * s["n_shouted_words"] > s["n_words"]),
    QualityRule("few_letters", lambda s: 5 * s["n_letterless_words"] > s["n_words"]),
    QualityRule(
        "word_length",
        lambda s: ~try_divide(s["word_chars"], s["n_words"]).between(3, 10),
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleStats]:
    """Profile each rule on about ``sample_rows`` documents and rank by rejections per second.

    Splitting text into words is shared by all rules, so that time is excluded from their costs.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    with cached(docs.select("text").sample(fraction, seed=0).repartition(1)) as sample:
        n_rows = max(sample.count(), 1)

        def profile_rules(rule_subset: Sequence[QualityRule]) -> tuple[int, float]:
            rejections = sample.select(
                count(_evaluate_rules(rule_subset, ())["rejected_by"])
            )
            start_time = time.perf_counter()
            return rejections.first()[0], time.perf_counter() - start_time

        baseline_seconds = min(profile_rules([])[1] for _ in range(2))
        rule_stats = []
        for rule in rules:
            n_rejected, seconds = profile_rules([rule])
            rule_seconds = max(seconds - baseline_seconds, _MIN_SECONDS)
            rule_stats.append(RuleStats(rule, n_rejected / n_rows, rule_seconds))
    return sorted(
        rule_stats,
        key=lambda stats: (-stats.selectivity / stats.seconds, stats.seconds),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the signals named in ``report`` to every row.

    ``rejected_by`` is the first failing rule in the planned order. That order depends on timings, so
    the value may differ between runs when several rules fail. Reported signals are computed once for
    every document. Null text is treated as empty, and a rule that yields null does not reject. Rows
    are evaluated independently, so duplicates get the same result. Existing columns with the added
    names are replaced.
    """
    ordered_rules = [stats.rule for stats in plan_cascade(docs, rules, sample_rows)]
    # A generator keeps the optimizer from inlining the cascade into every use of its fields.
    result_cols = inline(array(_evaluate_rules(ordered_rules, report)))
    evaluated = docs.drop("rejected_by", *report).select("*", result_cols)
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    ordered_rules = [stats.rule for stats in plan_cascade(docs, rules)]
    return docs.filter(_evaluate_rules(ordered_rules, ())["rejected_by"].isNull())


def _evaluate_rules(rules: Sequence[QualityRule], report: Sequence[str]) -> Column:
    """Evaluate the rules in order and return a struct of the reported signals and ``rejected_by``."""
    text = coalesce("text", lit(""))

    def evaluate_words(words: Column) -> Column:
        lazy_signals = {
            name: signal(text, words).cast("long") for name, signal in SIGNALS.items()
        }

        def build_result(values: Column) -> Column:
            reported = {name: values[name] for name in report}
            signals = {"text": text, **lazy_signals, **reported}
            rejected_by = when(lit(False), lit(None).cast("string"))
            for rule in rules:
                rejected_by = rejected_by.when(rule.rejects(signals), rule.name)
            fields = {**reported, "rejected_by": rejected_by}
            return struct(*(value.alias(name) for name, value in fields.items()))

        return bind_once(
            struct(*(lazy_signals[name].alias(name) for name in report)), build_result
        )

    return bind_once(extract_words(text), evaluate_words)
