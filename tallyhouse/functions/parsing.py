"""Strict parsers for string fields in bank feeds. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY

NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# A single CSV field, quoted or unquoted. Possessive quantifiers keep matching linear on long lines.
CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def _extract_number(text: Column) -> Column:
    """Extract the number from an amount such as `` -$1,234.50 ``; return an empty string if invalid."""
    return F.regexp_extract(F.translate(F.trim(text), "$,", ""), NUMBER_PATTERN, 0)


def parse_amount(text: Column) -> Column:
    """Parse an amount to two decimal places, rounding half away from zero; null on overflow."""
    return _extract_number(text).try_cast(MONEY)


def parse_comparable_amount(text: Column) -> Column:
    """Parse an amount of any size as a double, preserving comparisons with whole-cent thresholds.

    Any sub-cent remainder is collapsed to one digit so a value just past a threshold does not round onto it.
    """
    return F.regexp_replace(
        _extract_number(text), r"(?<=\.[0-9]{2})0*+[1-9][0-9]*", "1"
    ).try_cast("double")


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, optionally followed by a space or ``T`` and ``HH:mm:ss``."""
    return F.regexp_extract(F.trim(text), DATETIME_PATTERN, 0).try_cast("timestamp")


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return F.when(text.rlike(r"(?i)\A(true|false)\z"), text.try_cast("boolean"))


def parse_code(text: Column) -> Column:
    """Parse a code of one to nine ASCII digits as an integer."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def normalize_merchant(merchant: Column) -> Column:
    """Lowercase a merchant name and strip punctuation, since formatting varies between banks."""
    return F.regexp_replace(F.lower(merchant), "[^a-z0-9 ]", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV record into fields, with empty fields as null. Return null if the quoting is malformed.

    ``from_csv`` tolerates malformed quotes and requires a single schema, but schemas vary between uploads
    and truncated lines must be detected.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(
        rf"\A(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+\z"
    )
    return F.transform(
        F.when(~line.contains('"'), F.split(line, ",")).when(
            is_well_formed, raw_fields
        ),
        unquote,
    )
