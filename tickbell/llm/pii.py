"""Detect PII by format, and bootstrap further identifiers from the contexts it appears in.

E-mail addresses, IP addresses, card numbers and phone numbers are matched by format and serve as
seeds. Every identifier-like token is an *instance*, and the surrounding words form its context
*patterns*. A pattern's confidence is the smoothed mean score of its distinct instances, and an
instance's score is the decayed confidence of its best pattern. Spark iterates both scores over the
whole pattern-instance graph, and trusted patterns then flag tokens that match no known format, such
as account or badge numbers. No Python workers are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickbell.llm.expressions import bind_once, prefix_sums
from tickbell.llm.steps import Workspace, stored, select_texts

DISCOVERED_KIND = "identifier"
MIN_CONFIDENCE = 0.6
MIN_SUPPORT = 3.0
# An instance inherits this fraction of its best pattern's confidence, so scores decay with distance
# from the seeds.
DECAY = 0.95

# Scores never decrease. They have converged when an iteration adds at most this to mean confidence.
_TOLERANCE = 0.01
_CONTEXT_CHARS = 48
_MIN_IDENTIFIER_CHARS = 6
# Grouped digits, or punctuation-joined alphanumeric runs that contain a digit or an @.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9._%+@/-])(?:\+?[0-9](?:[ ().-]{0,2}+[0-9]){5,}+(?![\p{L}@_])"
    r"|(?=[\p{L}._%+/-]*+[0-9@])[\p{L}0-9]++(?:[._%+@/-]++[\p{L}0-9]++)*+)"
)
# Dates, year ranges, decimal numbers and version numbers, which are not PII.
_NON_PII_PATTERN = (
    r"\d{4}([./-]\d\d?){2}|(\d\d?[./-]){2}\d{2,4}|\d{4}-\d{4}|v?\d+(\.\d+){1,2}"
)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, pos: Column) -> Column:
        term = digit.cast("int") * (pos % 2 + 1)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


# The regex and validator for each PII kind. The lookbehinds and possessive quantifiers do not change
# what matches; they keep the search linear and avoid stack overflows on very long runs.
FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?+[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(8, 15),
    ),
}


def detect_pii(docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, an array of ``kind``, ``start`` and ``end``.

    Offsets are zero-based, end-exclusive and in code points. Spans are ordered by kind (``FORMATS``
    order, with discovered identifiers last) and then by start; spans of different kinds may overlap.
    ``seeds`` optionally adds known PII values in a single column. Format matches that fail
    validation, dates and version numbers lower a pattern's confidence and are never reported.

    Duplicate mentions count once. Null text is treated as empty and has no spans. Rows with null or
    duplicate ids each get their own result, and other columns are ignored.
    """
    with Workspace(docs.sparkSession, "personal-data") as workspace:
        scanned = workspace.store(
            select_texts(docs).select(
                monotonically_increasing_id().alias("row_no"),
                "doc_id",
                find_format_spans(col("text")).alias("spans"),
                _extract_mentions(col("text")).alias("mentions"),
            )
        )
        mentions = scanned.select("row_no", inline("mentions"))
        mentions = mentions.select("*", explode("patterns").alias("pattern")).drop(
            "patterns"
        )
        graph = workspace.store(mentions.select("pattern", "value", "prior").distinct())
        trusted_patterns = find_trusted_patterns(graph, seeds, workspace)
        span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        discovered = (
            mentions.filter("prior IS NULL")
            .join(trusted_patterns, "pattern", "semi")
            .groupBy("row_no")
            .agg(sort_array(collect_set(span)).alias("more"))
        )
        spans = concat("spans", coalesce("more", array())).alias("spans")
        return stored(
            scanned.join(discovered, "row_no", "left").select("doc_id", spans), "spans"
        )


def find_trusted_patterns(
    graph: DataFrame, seeds: DataFrame | None, workspace: Workspace
) -> DataFrame:
    """Iterate scores to convergence and return each trusted ``pattern`` with its ``confidence``.

    ``graph`` has one row per distinct ``pattern`` and ``value``. Its ``prior`` is 1 for known PII,
    0 for known non-PII, and null otherwise.
    """
    known_pii = graph.filter("prior = 1").select("value")
    known_pii = known_pii if seeds is None else known_pii.union(seeds)
    known_pii = scores = workspace.store(
        known_pii.distinct().withColumn("score", lit(1.0))
    )
    prev_metrics = {"count": 0, "total": 0.0}
    while True:
        support = F.sum("score")
        patterns = (
            graph.join(scores, "value", "left")
            .groupBy("pattern")
            .agg(
                support.alias("support"),
                (support / (count("*") + 1)).alias("confidence"),
            )
            .filter(
                (col("support") >= MIN_SUPPORT) & (col("confidence") >= MIN_CONFIDENCE)
            )
        )
        total = coalesce(F.sum("confidence"), lit(0.0))
        patterns, metrics = workspace.store_measuring(
            patterns, count=count("*"), total=total
        )
        converged = (
            metrics["total"] - prev_metrics["total"] <= _TOLERANCE * metrics["count"]
        )
        if converged and metrics["count"] <= prev_metrics["count"]:
            return patterns
        prev_metrics = metrics
        inferred = (
            graph.filter("prior IS NULL")
            .join(patterns, "pattern")
            .select("value", DECAY * col("confidence"))
        )
        max_scores = (
            known_pii.union(inferred)
            .groupBy("value")
            .agg(F.max("score").alias("score"))
        )
        scores = workspace.store(max_scores)


def find_format_spans(text: Column) -> Column:
    """Return the spans of each format's leftmost, non-overlapping matches that pass validation."""

    def find_spans(kind: str) -> Column:
        pattern, is_valid = FORMATS[kind]
        valid = F.filter(
            _find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        return transform(
            valid,
            lambda match: _named_struct(
                kind=lit(kind), start=match["start"], end=match["end"]
            ),
        )

    return concat(*map(find_spans, FORMATS))


def redact(text: Column, spans: Column, mask: str = "[private]") -> Column:
    """Replace each contiguous range of ``text`` covered by ``spans`` with ``mask``."""

    def apply_mask(chars: Column) -> Column:
        masked = flatten(transform(spans, lambda s: sequence(s["start"], s["end"] - 1)))
        unmasked = array_except(sequence(lit(0).cast("long"), size(chars)), masked)

        def render_text(positions: Column) -> Column:
            def render_char(pos: Column, i: Column) -> Column:
                follows_gap = pos - coalesce(get(positions, i - 1), lit(-1)) > 1
                return concat_ws(
                    "", when(follows_gap, mask), get(chars, pos.cast("int"))
                )

            return array_join(transform(positions, render_char), "")

        return bind_once(unmasked, render_text)

    return when(size(spans) > 0, bind_once(split(text, ""), apply_mask)).otherwise(text)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, and the text ``before`` and ``after``."""

    def locate_matches(values: Column) -> Column:
        def build_matches(gaps: Column) -> Column:
            def build_match(end: Column, i: Column) -> Column:
                span = {"start": end - length(values[i]), "end": end}
                return _named_struct(
                    value=values[i], **span, before=gaps[i], after=gaps[i + 1]
                )

            lengths = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(prefix_sums(lengths.cast("array<bigint>")), build_match)

        matches = bind_once(split(text, pattern), build_matches)
        return when(size(values) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _extract_mentions(text: Column) -> Column:
    """Extract identifier-like tokens, each with its offsets, prior and context patterns."""

    def build_mention(match: Column) -> Column:
        return _named_struct(
            value=match["value"],
            start=match["start"],
            end=match["end"],
            prior=_prior(match["value"]),
            patterns=_context_patterns(match["before"], match["after"]),
        )

    def is_long_enough(match: Column) -> Column:
        return length(match["value"]) >= _MIN_IDENTIFIER_CHARS

    return transform(
        F.filter(_find_matches(text, _IDENTIFIER_PATTERN), is_long_enough),
        build_mention,
    )


def _prior(value: Column) -> Column:
    is_card_like = value.rlike("^[0-9 -]++$") & length(_digits(value)).between(16, 19)
    patterns = (_NON_PII_PATTERN, FORMATS["ip"][0], FORMATS["phone"][0])
    is_non_pii = reduce(
        or_, (value.rlike(f"^(?:{pattern})$") for pattern in patterns), is_card_like
    )
    return when(size(find_format_spans(value)) > 0, 1).when(is_non_pii, 0)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two, and one per side, with punctuation."""
    left, right = (
        regexp_replace(lower(side), r"\s+", " ")
        for side in (
            F.right(before, lit(_CONTEXT_CHARS)),
            F.left(after, lit(_CONTEXT_CHARS)),
        )
    )
    prev_word = regexp_substr(left, lit(r"\p{L}++\P{L}*+$"))
    prev_bigram = regexp_substr(left, lit(r"\p{L}++\P{L}++\p{L}++\P{L}*+$"))
    next_word = regexp_substr(right, lit(r"^\P{L}*+\p{L}++"))
    slot = lit("{}")
    contexts = [(prev_word, slot), (prev_bigram, slot), (prev_word, slot, next_word)]
    return array_compact(array(*(concat(*parts) for parts in contexts)))
