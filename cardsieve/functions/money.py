"""Monetary amounts: parsed from strings into exact decimals, and cast to doubles only for presentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cardsieve.functions.text import matches
from cardsieve.schemas import MONEY_COLUMNS

MONEY = DecimalType(12, 2)

# Formatting characters to strip from an amount, and the pattern the result must match.
_FORMATTING_CHARS = ("$", ",", " ")
_NUMBER_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"


def parse_money(text: Column) -> Column:
    """Parse strings such as `$2,405.90` or ` -$3.10 `; anything else (`NaN`, `1e3`, `€5`) is null."""
    for char in _FORMATTING_CHARS:
        text = F.replace(text, F.lit(char))
    return F.when(matches(text, _NUMBER_PATTERN), text.try_cast(MONEY))


def cast_money_to_decimal(df: DataFrame) -> DataFrame:
    """Convert every money column of `df`, whether string or numeric, to an exact decimal."""
    return df.withColumns(
        {
            name: (
                parse_money(F.col(name))
                if dtype == "string"
                else F.col(name).try_cast(MONEY)
            )
            for name, dtype in df.dtypes
            if name in MONEY_COLUMNS
        }
    )


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double for presentation."""
    return df.withColumns(
        {
            name: F.col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype.startswith("decimal")
        }
    )


def cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("long")


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))
