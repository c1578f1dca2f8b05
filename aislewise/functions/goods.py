"""Parse and format point-of-sale item lists stored as strings, such as ``['kale', "Tovo's rusks"]``.

A valid list is a comma-separated sequence of items in square brackets, with optional spaces around the delimiters.
Items are single- or double-quoted; within an item, a backslash escapes the enclosing quote or another backslash.
The input is only parsed, never evaluated as code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_ITEM = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_LIST = rf"(?s)\A *+\[ *+(?:{_ITEM}(?: *+, *+{_ITEM})*+)? *+\] *+\z"
# With these options, a valid list without backslashes parses as JSON, which is faster than regex extraction.
_JSON_DIALECT = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}


def is_valid_list(list_text: Column) -> Column:
    """Check whether the string is a valid list. Returns false for null."""
    return list_text.isNotNull() & list_text.rlike(_LIST)


def parse_goods(list_text: Column) -> Column:
    """Parse a list string into an array, preserving order and duplicates. Returns null for malformed input."""
    json_items = F.from_json(list_text, "array<string>", _JSON_DIALECT)
    regex_items = F.transform(
        F.regexp_extract_all(list_text, F.lit("(?s)" + _ITEM), 0), _unquote
    )
    return F.when(
        is_valid_list(list_text),
        F.when(list_text.contains("\\"), regex_items).otherwise(json_items),
    )


def format_goods(goods: Column) -> Column:
    """Serialise an array of items to a list string that round-trips through ``parse_goods``."""
    quoted_items = F.transform(
        goods, lambda item: F.concat(F.lit("'"), _escape(item), F.lit("'"))
    )
    return F.concat(F.lit("["), F.array_join(quoted_items, ", "), F.lit("]"))


def _unquote(item: Column) -> Column:
    unquoted = item.substr(F.lit(2), F.length(item) - 2)
    escape_pattern = F.when(item.startswith("'"), r"\\(['\\])").otherwise(r'\\(["\\])')
    return F.regexp_replace(unquoted, escape_pattern, F.lit("$1"))


def _escape(item: Column) -> Column:
    return F.replace(
        F.replace(item, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")
    )
