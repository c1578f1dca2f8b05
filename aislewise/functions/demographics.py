"""Demographic attributes derived from a customer's name and birth date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# Supported birth date formats: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss and MM/dd/yyyy hh:mm AM (or PM).
_ISO_DATE = r"\A((?!0000)\d{4}-\d\d-\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_US_DATE = r"\A(\d\d)/(\d\d)/(\d{4}) (?:0[1-9]|1[0-2]):[0-5]\d [AP]M\z"

_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def degree(name: Column) -> Column:
    """Extract the degree prefix (the text before the first dot) from a name, or null if there is no dot."""
    return F.when(name.contains("."), F.substring_index(name, ".", 1))


def bare_name(name: Column) -> Column:
    """Strip the degree prefix and surrounding whitespace from a name."""
    return F.regexp_replace(
        F.substr(name, F.instr(name, ".") + 1), _SURROUNDING_WHITESPACE, ""
    )


def parse_birth_date(raw_date: Column) -> Column:
    """Parse a birth date, returning null for unsupported formats and invalid dates."""
    iso_date = F.regexp_replace(raw_date, _US_DATE, "$3-$1-$2")
    return F.regexp_extract(iso_date, _ISO_DATE, 1).try_cast("date")


def age_in_years(as_of_date: date, birth_date: Column) -> Column:
    """Return the age on ``as_of_date`` in whole years of 365.25 days."""
    return F.floor(F.datediff(F.lit(as_of_date), birth_date) / DAYS_PER_YEAR).cast(
        "int"
    )
