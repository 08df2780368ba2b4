"""Detect direct identifiers (PII) in text: email addresses, IP addresses, payment cards and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    concat,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyward.functions.arrays import bind_once, prefix_scan
from tallyward.llm.columns import find_regex_matches


@dataclass(frozen=True)
class Identifier:
    """Detection rule for one kind of PII.

    `pattern` is a Java regex that must not match the empty string. Matches that fail `is_valid` are dropped.
    `clue` is a cheaper prefilter regex that must match every text containing a valid match.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted_digits = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    luhn_sum = aggregate(weighted_digits, lit(0), lambda acc, digit: acc + digit)
    return when(
        length(_extract_digits(value)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking
# and stack overflows in Java's regex engine on long runs of letters or digits.
EMAIL = Identifier(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP_ADDRESS = Identifier(
    "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ip_address
)
CARD = Identifier(
    "card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][0-9 -]{12}", _is_card_number
)
PHONE = Identifier("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone_number)
DIRECT_IDENTIFIERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
# The patterns above capture adjacent numbers as one match, which then fails validation. These rules cover that case.
CONSECUTIVE_NUMBER_IDENTIFIERS = (
    Identifier("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])", CARD.clue, _is_card_number),
    Identifier("phone", r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?![0-9])", PHONE.clue),
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def span(kind: Column, start: Column, end: Column) -> Column:
    return struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def find_identifier_spans(
    text: Column, identifiers: Sequence[Identifier] = DIRECT_IDENTIFIERS
) -> Column:
    """Return valid matches as `(kind, start, end)`, ordered by rule, then start. Different kinds may overlap."""

    def find_spans(identifier: Identifier) -> Column:
        valid_matches = F.filter(
            find_regex_matches(text, identifier.pattern),
            lambda match: identifier.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: span(lit(identifier.kind), match["start"], match["end"]),
        )
        return when(text.rlike(identifier.clue), spans).otherwise(
            array().cast(SPANS_TYPE)
        )

    return concat(*map(find_spans, identifiers))


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort spans by start and merge overlaps, keeping the first span's kind. `spans` must not be empty."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        indices = sequence(lit(0), size(sorted_spans) - 1)
        first_indices = F.filter(
            indices,
            lambda i: (i == 0)
            | (get(sorted_spans, i)["start"] >= get(max_ends, i - 1)),
        )
        last_indices = F.filter(
            indices,
            lambda i: (i == size(sorted_spans) - 1)
            | (get(sorted_spans, i + 1)["start"] >= get(max_ends, i)),
        )
        return zip_with(
            first_indices,
            last_indices,
            lambda first, last: span(
                get(sorted_spans, first)["kind"],
                get(sorted_spans, first)["start"],
                get(max_ends, last),
            ),
        )

    return bind_once(
        array_sort(spans, lambda left, right: left["start"] - right["start"]),
        lambda sorted_spans: bind_once(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )
