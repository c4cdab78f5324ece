"""Predicates on string columns."""

from pyspark.sql import Column

# A numeric identifier, limited to 18 digits so that it always fits in a bigint.
IDENTIFIER_PATTERN = "[0-9]{1,18}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `^...$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")
