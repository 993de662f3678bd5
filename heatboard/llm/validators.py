"""Column expressions that validate candidate matches with checksums and format rules."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)


def always(_match: Column) -> Column:
    """Accept every match. Used for patterns that need no validation."""
    return lit(True)


def digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Build a validator that checks the digit count is within the inclusive range."""
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def card_number_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Build a validator that checks the digit count and the Luhn checksum."""
    return lambda match: digit_count_validator(min_digits, max_digits)(
        match
    ) & passes_luhn(match)


def passes_luhn(match: Column) -> Column:
    """Check that the digits have a valid Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(_extract_digits(match)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def iban(match: Column) -> Column:
    """Check that the match has a valid IBAN length and mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def ipv4(match: Column) -> Column:
    """Check that no octet exceeds 255."""
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def social_security_number(match: Column) -> Column:
    """Check that the area, group and serial numbers are valid for a US SSN."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def letters_and_digits(match: Column) -> Column:
    """Check for both letters and digits, to distinguish random keys from long words."""
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")
