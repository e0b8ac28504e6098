"""PII formats: how each is detected, validated and pseudonymized with a format-preserving permutation.

A rewrite function takes a matched value and a keyed permutation, and returns the pseudonym, or null if it is invalid.
"""

import calendar
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    expr,
    floor,
    format_string,
    get,
    greatest,
    instr,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from formbook.llm import personal_patterns as patterns
from formbook.llm.frames import let

Permutation = Callable[[Column, Column], Column]
"""Maps an array of symbols and an array of their radices to the permuted symbols."""

_FIRST_YEAR, _YEARS = 1900, 200
_LEAP_DAY = 229
_FIRST_LEAP_YEAR = 1904
_LEAP_YEAR_RADIX = 7
_MONTHS = range(1, 13)

# Days of the year, encoded as 100 * month + day. Each is permuted within its own class, so an unambiguous date stays
# unambiguous. The first two classes match element by element with month and day swapped, so an ambiguous date like
# 05/03/1990 gets the correct pseudonym under either interpretation.
_DAY_CLASSES = (
    [100 * low + high for low, high in combinations(_MONTHS, 2)],
    [100 * high + low for low, high in combinations(_MONTHS, 2)],
    [100 * month + month for month in _MONTHS],
    [
        100 * month + day
        for month in _MONTHS
        for day in range(13, calendar.monthrange(_FIRST_YEAR, month)[1] + 1)
    ],
    [_LEAP_DAY],
)
_DATE_FIELD_PATTERN = r"[0-9]+|\p{L}{3,}"

# Basic and accented Latin, Greek and Cyrillic letters.
_LETTERS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_MAILBOX_ALPHABETS = [string.digits, *_LETTERS, *map(str.upper, _LETTERS)]


@dataclass(frozen=True)
class PiiFormat:
    """A type of PII. Its Java regexes match only text containing a digit or ``@``, and only from the start of a word.

    ``weak_pattern`` is prone to false positives, so any other overlapping match takes precedence over it.
    """

    name: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]
    weak_pattern: str | None = None

    @property
    def patterns(self) -> tuple[str, ...]:
        """The primary pattern, followed by the weak pattern if set."""
        return (
            (self.pattern, self.weak_pattern) if self.weak_pattern else (self.pattern,)
        )


def find_all(text: Column, pattern: str) -> Column:
    """Return an array of all matches of ``pattern`` in ``text``."""
    return regexp_extract_all(text, lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of the ``replacements`` array."""
    segments = split(text, pattern)
    parts = zip_with(
        segments,
        replacements.cast("array<string>"),
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return array_join(parts, "")


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return find_all(value, pattern).cast("array<long>")


def _permute_digits(
    digits: Column, permute: Permutation, prefix_length: Column, dropped: int = 0
) -> Column:
    """Preserve the first ``prefix_length`` digits, remove the last ``dropped`` digits, and permute the rest."""
    count = size(digits) - prefix_length - dropped
    permuted = permute(
        F.slice(digits, prefix_length + 1, count), array_repeat(lit(10), count)
    )
    return concat(F.slice(digits, 1, prefix_length), permuted)


def _luhn_check_digit(payload: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(payload),
        lambda digit, index: when(index % 2 == 0, doubled[digit.cast("int")]).otherwise(
            digit
        ),
    )
    return pmod(
        aggregate(terms, lit(0).cast("long"), lambda acc, term: acc - term), lit(10)
    )


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving the 1-2 digit network prefix and recomputing the check digit."""

    def rewrite(digits: Column) -> Column:
        is_valid = _luhn_check_digit(
            F.slice(digits, 1, size(digits) - 1)
        ) == element_at(digits, -1)
        payload = _permute_digits(
            digits, permute, when(digits[0] == 2, 2).otherwise(1), dropped=1
        )
        return when(
            is_valid,
            replace_matches(
                value,
                "[0-9]",
                let(
                    payload,
                    lambda permuted: array_append(
                        permuted, _luhn_check_digit(permuted)
                    ),
                ),
            ),
        )

    return let(_extract_numbers(value), rewrite)


def _iban_check_digits(iban: Column) -> Column:
    rotated = concat(substring(iban, 5, 64), substring(iban, 1, 2), lit("00"))
    values = transform(
        find_all(rotated, "[0-9A-Z]"),
        lambda character: conv(character, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values, lit(0), lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a mod-97-valid IBAN, preserving the country code and other letters and recomputing check digits."""
    permuted = replace_matches(
        value,
        "[0-9]",
        let(
            _extract_numbers(value),
            lambda digits: _permute_digits(digits, permute, lit(2)),
        ),
    )
    with_check_digits = let(
        permuted, lambda iban: overlay(iban, _iban_check_digits(iban), 3)
    )
    return when(_iban_check_digits(value) == substring(value, 3, 2), with_check_digits)


def _pseudonymize_phone(value: Column, permute: Permutation) -> Column:
    """Permute up to the last ten digits of an 8-15 digit phone number, preserving the calling code after a ``+``."""

    def rewrite(digits: Column) -> Column:
        calling_code = regexp_extract(
            regexp_replace(value, "[^0-9]", ""), patterns.CALLING_CODE, 0
        )
        prefix_length = greatest(
            size(digits) - 10,
            when(value.startswith("+"), length(calling_code)).otherwise(0),
        )
        return when(
            size(digits).between(8, 15),
            replace_matches(
                value, "[0-9]", _permute_digits(digits, permute, prefix_length)
            ),
        )

    return let(_extract_numbers(value), rewrite)


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an SSN. A valid SSN has an area number from 001 to 899 other than 666, and no all-zero field."""

    def format_ssn(ranks: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            ranks[0] + 1 + (ranks[0] >= 665).cast("int"),
            ranks[1] + 1,
            ranks[2] + 1,
        )

    def rewrite(fields: Column) -> Column:
        area = fields[0]
        ranks = array(area - 1 - (area > 666).cast("int"), fields[1] - 1, fields[2] - 1)
        is_valid = (array_min(fields) > 0) & (area < 900) & (area != 666)
        return when(is_valid, let(permute(ranks, lit([898, 99, 9999])), format_ssn))

    return let(_extract_numbers(value, "[0-9]+"), rewrite)


def _pseudonymize_ipv4(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address with octets up to 255, preserving each octet's digit count and leading zeros."""

    def rewrite(octets: Column) -> Column:
        lower_bounds = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        ranks = permute(
            zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
        )
        new_octets = zip_with(ranks, lower_bounds, lambda rank, low: rank + low)
        return when(
            array_max(octets) <= 255,
            replace_matches(value, "[1-9][0-9]*|0(?![0-9])", new_octets),
        )

    return let(_extract_numbers(value, "[0-9]+"), rewrite)


def _pseudonymize_ipv6(value: Column, permute: Permutation) -> Column:
    """Permute an IPv6 address's hex digits as written, preserving the first group, which identifies the address type."""
    pattern = "(?<=.{4})[0-9a-fA-F]"

    def rewrite(digits: Column) -> Column:
        nibbles = transform(digits, lambda digit: conv(digit, 16, 10))
        permuted = permute(nibbles, array_repeat(lit(16), size(digits)))
        return replace_matches(
            value, pattern, transform(permuted, lambda digit: F.hex(digit))
        )

    pseudonym = let(find_all(value, pattern), rewrite)
    return let(
        pseudonym,
        lambda address: when(value.rlike("[A-F]"), upper(address)).otherwise(
            lower(address)
        ),
    )


def _permute_date(year: Column, month_day: Column, permute: Permutation) -> Column:
    """Return the permuted ``[year, 100 * month + day]``, or null unless the input is a valid date in 1900-2099."""
    is_leap_day = month_day == _LEAP_DAY
    day_classes = expr(
        f"array({', '.join(f'array({str(days)[1:-1]})' for days in _DAY_CLASSES)})"
    )

    def permute_within_class(days: Column) -> Column:
        leap_rank = floor((year - _FIRST_LEAP_YEAR) / 4)
        radix = _LEAP_YEAR_RADIX
        ranks = when(is_leap_day, array(floor(leap_rank / radix), leap_rank % radix))
        ranks = ranks.otherwise(
            array(year - _FIRST_YEAR, array_position(days, month_day) - 1)
        )
        radices = when(is_leap_day, lit([radix, radix])).otherwise(
            array(lit(_YEARS), size(days))
        )

        def ranks_to_date(new_ranks: Column) -> Column:
            leap_date = array(
                _FIRST_LEAP_YEAR + 4 * (radix * new_ranks[0] + new_ranks[1]), month_day
            )
            return when(is_leap_day, leap_date).otherwise(
                array(_FIRST_YEAR + new_ranks[0], days[new_ranks[1]])
            )

        is_valid = year.between(_FIRST_YEAR, _FIRST_YEAR + _YEARS - 1) & (
            ~is_leap_day | (year % 4 == 0) & (leap_rank >= 0)
        )
        return when(
            days.isNotNull() & is_valid,
            let(permute(ranks, radices).cast("array<int>"), ranks_to_date),
        )

    return let(
        get(F.filter(day_classes, lambda days: array_contains(days, month_day)), 0),
        permute_within_class,
    )


def _detect_date_layout(value: Column) -> Column:
    """Return a struct with the ``order`` and ``months`` of the first matching date layout."""

    def to_struct(layout: patterns.DateLayout) -> Column:
        return struct(
            lit(layout.order).alias("order"), lit(layout.months).alias("months")
        )

    return coalesce(
        *(
            when(value.rlike(f"^(?:{layout.pattern})$"), to_struct(layout))
            for layout in patterns.DATE_LAYOUTS
        )
    )


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a valid date in 1900-2099. A given date maps to the same pseudonym in every layout and language."""

    def rewrite(layout: Column, fields: Column) -> Column:
        year, month, day = (fields[instr(layout.order, letter) - 1] for letter in "ymd")
        month_names = split(layout.months, " ")
        has_month_name = layout.months != ""
        month_number = when(
            has_month_name, array_position(month_names, month).cast("int")
        ).otherwise(month.try_cast("int"))
        is_padded = when(has_month_name, day.startswith("0")).otherwise(
            length(concat(month, day)) == 4
        )

        def format_field(number: Column) -> Column:
            return when(is_padded, lpad(number.cast("string"), 2, "0")).otherwise(
                number.cast("string")
            )

        def format_date(new_date: Column) -> Column:
            new_month = (new_date[1] / 100).cast("int")
            month_text = when(
                has_month_name, get(month_names, new_month - 1)
            ).otherwise(format_field(new_month))
            new_fields = array(
                new_date[0].cast("string"), month_text, format_field(new_date[1] % 100)
            )
            fields_by_letter = map_from_arrays(lit(list("ymd")), new_fields)
            return replace_matches(
                value,
                _DATE_FIELD_PATTERN,
                transform(
                    split(layout.order, ""), lambda letter: fields_by_letter[letter]
                ),
            )

        permuted = let(
            100 * month_number + day.cast("int"),
            lambda month_day: _permute_date(year.cast("int"), month_day, permute),
        )
        return let(
            permuted, lambda new_date: when(new_date.isNotNull(), format_date(new_date))
        )

    return let(
        _detect_date_layout(value),
        lambda layout: let(
            find_all(value, _DATE_FIELD_PATTERN), lambda fields: rewrite(layout, fields)
        ),
    )


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Permute the digits and letters of an email's local part, each within its alphabet and case. Preserve the domain."""
    pattern = f"[{''.join(_MAILBOX_ALPHABETS)}](?=[^@]*@)"

    def rewrite(characters: Column) -> Column:
        def permute_characters(alphabets: Column) -> Column:
            ranks = zip_with(
                alphabets,
                characters,
                lambda alphabet, character: instr(alphabet, character) - 1,
            )
            new_ranks = permute(
                ranks, transform(alphabets, lambda alphabet: length(alphabet))
            )
            new_characters = zip_with(
                alphabets,
                new_ranks,
                lambda alphabet, rank: substring(alphabet, rank.cast("int") + 1, 1),
            )
            return replace_matches(value, pattern, new_characters)

        known_alphabets = lit(_MAILBOX_ALPHABETS)
        character_alphabets = transform(
            characters,
            lambda character: F.filter(
                known_alphabets, lambda alphabet: alphabet.contains(character)
            )[0],
        )
        return when(size(characters) > 0, let(character_alphabets, permute_characters))

    return let(find_all(value, pattern), rewrite)


PII_FORMATS = (
    PiiFormat("email", patterns.EMAIL, _pseudonymize_email),
    PiiFormat("iban", patterns.IBAN, _pseudonymize_iban),
    PiiFormat("ip_address", patterns.IPV4, _pseudonymize_ipv4),
    PiiFormat("ipv6_address", patterns.IPV6, _pseudonymize_ipv6),
    PiiFormat("social_security", patterns.SOCIAL_SECURITY, _pseudonymize_ssn),
    PiiFormat("date", patterns.DATE, _pseudonymize_date),
    PiiFormat("phone", patterns.PHONE, _pseudonymize_phone, patterns.PHONE_WITH_SPACES),
    PiiFormat("card", patterns.CARD, _pseudonymize_card, patterns.UNKNOWN_NETWORK_CARD),
)
"""Supported formats in priority order. When valid matches overlap, the earlier format takes precedence."""
