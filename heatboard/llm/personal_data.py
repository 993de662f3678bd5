"""Detect and redact PII using only Spark SQL expressions, in a single pass with no shuffle.

A regex finds candidate spans, a validator checks them, and context words raise or lower each span's
score. All patterns run in linear time and constant stack space, even on adversarial input.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from heatboard.llm import validators
from heatboard.llm.columns import let

# Scores are percentages.
MIN_SCORE = 50
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20
CONTEXT_CHARS = 40

# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "isbn|serial|sku|order|invoice|version|build|commit|checksum|sha1|sha256|md5"
)
PHONE_WORDS = "phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|call|fax"
CARD_WORDS = "card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta|payment"
IP_WORDS = "ip|ipv4|ipv6|address|host|client|login"


class Recognizer(NamedTuple):
    """The Java regex `pattern`, validator, base `score` and context words for one `kind` of PII."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    context_words: str


# These meet MIN_SCORE even after the context penalty. Their lookbehinds avoid retrying from inside
# a run of characters that has already failed to match.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        validators.always,
        80,
        "email|mail|contact|courriel|correo",
    ),
    Recognizer(
        "ip", r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}", validators.ipv4, 70, IP_WORDS
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        validators.card_number_validator(14, 19),
        70,
        CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        validators.digit_count_validator(10, 15),
        70,
        PHONE_WORDS,
    ),
)

# The first two also catch numbers that the base patterns merge with an adjacent number.
ADDED_RECOGNIZERS = (
    Recognizer(
        "card_number",
        r"[2-6](?<![0-9A-Za-z].)(?:[0-9]{12,18}+|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        validators.card_number_validator(13, 19),
        60,
        CARD_WORDS,
    ),
    Recognizer(
        "phone_number",
        r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        validators.always,
        60,
        PHONE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"[0-9](?<![0-9+].)[0-9]{1,4}+(?:[ ./-][0-9]{2,8}+){1,4}+(?![0-9])",
        validators.digit_count_validator(9, 12),
        30,
        PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?![A-Za-z0-9])",
        validators.iban,
        80,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        validators.social_security_number,
        40,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "access_key",
        r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])",
        validators.always,
        80,
        "key|token|secret",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        validators.letters_and_digits,
        30,
        "key|token|secret|password|passwd|bearer",
    ),
)


def find_personal_data(
    text: Column,
    base: Sequence[Recognizer] = BASE_RECOGNIZERS,
    added: Sequence[Recognizer] = ADDED_RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> Column:
    """Return the PII spans in `text` as an array of (`start`, `rank`, `end`, `kind`, `score`).

    Offsets are zero-based code point positions, with `end` exclusive. `rank` is the recognizer's
    index in `base` followed by `added`, and spans are sorted by start, then rank. Each recognizer
    takes its leftmost non-overlapping matches and does not retry rejected ones. Spans of different
    kinds may overlap, but a span from `added` is dropped if the previous span contains it. Null or
    empty text has no spans. The expression is evaluated per row and uses no other columns.
    """

    def find_all_spans(content: Column) -> Column:
        span_arrays = [
            _find_spans(content, rec, rank) for rank, rec in enumerate([*base, *added])
        ]
        spans = flatten(array_compact(array(*span_arrays)))
        return sort_array(F.filter(spans, lambda span: span["score"] >= min_score))

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            ends_after_previous = span["end"] > coalesce(
                get(spans, i - 1)["end"], lit(0)
            )
            return (span["rank"] < len(base)) | ends_after_previous

        return F.filter(spans, should_keep)

    return let(let(coalesce(text, lit("")), find_all_spans), drop_redundant_spans)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Null text stays null.

    Overlapping spans produce adjacent placeholders. Starts and ends are sorted independently, so
    the unredacted text always lies between one end and the next start.
    """

    def replace_spans(pii_spans: Column, ends: Column, characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0))
            return array_join(F.slice(characters, start + 1, length), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prefix = slice_text(coalesce(get(ends, i - 1), lit(0)), span["start"])
            return concat(prefix, lit("["), upper(span["kind"]), lit("]"))

        suffix = slice_text(element_at(ends, -1), size(characters))
        return concat(array_join(transform(pii_spans, redact_segment), ""), suffix)

    def redact_if_needed(pii_spans: Column) -> Column:
        inputs = struct(
            sort_array(pii_spans["end"]).alias("ends"), split(text, "").alias("chars")
        )
        redacted = let(
            inputs,
            lambda bound: replace_spans(pii_spans, bound["ends"], bound["chars"]),
        )
        return when(size(pii_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's spans, or null if nothing matches. Invalid matches get a null score.

    Splitting on the pattern yields the gaps around the matches, which give offsets and context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = _score_with_context(recognizer, gaps[i], gaps[i + 1])
            return struct(
                (end - F.length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(recognizer.is_valid(matches[i]), score).alias("score"),
            )

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(let(lengths, _prefix_sums), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        return when(
            size(matches) > 0, let(gaps, lambda bound: build_spans(matches, bound))
        )

    return let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context_size = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, context_size), left(after, context_size))

    def score_keywords(keywords: str, weight: int) -> Column:
        pattern = rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"
        return when(context.rlike(pattern), weight).otherwise(0)

    bonus = score_keywords(recognizer.context_words, CONTEXT_BONUS)
    return least(
        recognizer.score
        + bonus
        - score_keywords(NEGATIVE_CONTEXT_WORDS, CONTEXT_PENALTY),
        lit(100),
    )


def _prefix_sums(steps: Column) -> Column:
    """Compute prefix sums by stride doubling; appending to an array would take quadratic time."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(sequence(lit(0), floor(log2(size(steps)))), steps, add_shifted)
