"""Detect and mask personally identifiable information (PII) using only Spark's built-in column functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower their
score. Patterns use possessive quantifiers and start only where a match is possible, which keeps matching time linear
and stack depth constant on long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.documents import array_sum, let, running_sums

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number identifies an item rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
    "checksum",
)
CHUNK_CHARS = 512


@dataclass(frozen=True)
class Recognizer:
    """A PII detection rule. ``score`` is the base score; at 0.7 or above, context cannot push it below ``MIN_SCORE``."""

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)


def passes_luhn(digits: Column) -> Column:
    """Validate a payment card's Luhn check digit (ISO/IEC 7812)."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate the check digits of an IBAN (ISO 13616). The input must not contain spaces."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    ) & passes_luhn(_extract_digits(match))


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    return let(
        F.translate(match, " ", ""),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "tarjeta",
)
PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# These PII types are distinctive enough to be reported regardless of context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "write"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("ip", "address", "host"),
        _is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        CARD_CONTEXT_WORDS,
        _make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        PHONE_CONTEXT_WORDS,
        _is_phone_number,
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        _is_iban,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.3,
        CARD_CONTEXT_WORDS,
        _make_card_validator(13, 15),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].|[0-9] .)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.4,
        ("ssn", "social security"),
        _is_social_security_number,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of ``(kind, start, end, score)`` spans, ordered by recognizer and then by start.

    Offsets are zero-based, end-exclusive and measured in code points. Each recognizer takes its leftmost
    non-overlapping matches, and substrings of a match that fails validation are not retried. Spans of different kinds
    may overlap. Null or empty text has no spans, and long texts are searched in full.
    """

    def find_spans(non_null_text: Column) -> Column:
        candidates = F.concat(
            *[
                _find_recognizer_spans(non_null_text, recognizer)
                for recognizer in recognizers
            ]
        )
        return F.filter(candidates, lambda span: span["score"] >= min_score)

    return let(F.coalesce(text, F.lit("")), find_spans)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans merge into one mask."""

    def build_masked_text(sorted_spans: Column, ends: Column, chunks: Column) -> Column:
        # Starts and ends are sorted independently, so unmasked text lies between the previous end and each start.
        def render_gap_and_mask(span: Column, index: Column) -> Column:
            gap_start = F.zeroifnull(F.get(ends, index - 1))
            gap = _chunked_substring(chunks, gap_start, span["start"])
            return F.when(
                span["start"] >= gap_start,
                F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, render_gap_and_mask),
            _chunked_substring(chunks, F.array_max(ends), F.length(text)),
        )

    def apply_masks(sorted_spans: Column) -> Column:
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)
        bindings = F.struct(
            F.sort_array(sorted_spans["end"]).alias("ends"), chunks.alias("chunks")
        )
        masked_text = let(
            bindings,
            lambda bound: build_masked_text(
                sorted_spans, bound["ends"], bound["chunks"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return let(F.sort_array(sortable_spans), apply_masks)


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask the spans that ``find_pii_spans`` detects in ``text``, keeping all rows and columns. Null text stays null.

    Duplicate rows are each masked, empty input gives empty output, and no other column is read or changed.
    """
    text = F.col("text").cast("string")
    return docs.withColumn(
        "text", mask_spans(text, find_pii_spans(text, recognizers, min_score))
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each valid match. Offsets come from the cumulative lengths of matches and gaps."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(index: Column, end: Column) -> Column:
            context_parts = F.right(gaps[index], F.lit(CONTEXT_CHARS)), F.left(
                gaps[index + 1], F.lit(CONTEXT_CHARS)
            )
            score = let(
                F.concat_ws(" ", *context_parts),
                lambda context: _score_match(recognizer, context),
            )
            start = end - F.length(matches[index])
            fields = {
                "kind": F.lit(recognizer.kind),
                "start": start,
                "end": end,
                "score": score,
            }
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        ends = running_sums(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            )
        )
        spans = F.transform(
            ends,
            lambda end, index: F.when(
                recognizer.is_valid(matches[index]), build_span(index, end)
            ),
        )
        return F.filter(spans, lambda span: span.isNotNull())

    def locate_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_matched
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    adjustment = CONTEXT_BONUS * contains_any(
        recognizer.context_words
    ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 6)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from chunked text, which avoids scanning the full text from the beginning."""
    first, last = (F.floor(offset / CHUNK_CHARS).cast("int") for offset in (start, end))
    return F.substr(
        F.concat_ws("", F.slice(chunks, first + 1, last - first + 1)),
        start % CHUNK_CHARS + 1,
        end - start,
    )
