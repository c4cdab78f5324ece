"""Model inputs: categorical transaction features (traits), each with a fixed list of human-readable levels.

A transaction's levels are packed into a single integer column, `traits`, using mixed-radix encoding.
Level 0 represents missing or invalid values, so every transaction can be scored. Merchant categories
have no fixed list of levels, so `mcc` remains a separate column and its learned values are kept in a table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.constants import array_literal
from cardsieve.functions.money import cents
from cardsieve.functions.rates import integer_divide, unrounded_pct

UNKNOWN = "unknown"

# The complete set of model input columns.
FEATURE_COLUMNS = ("traits", "mcc")


@dataclass(frozen=True, eq=False)
class Trait:
    """A categorical feature. `rule` is a SQL expression returning a row's index in `levels`, or null if unknown."""

    name: str
    rule: str
    levels: Sequence[str]

    def packed(self) -> Column:
        """Encode this trait's level as its component of the packed `traits` value."""
        return F.zeroifnull(F.expr(self.rule)).cast("long") * self._step()

    def unpacked(self) -> Column:
        """Decode this trait's level index from the packed `traits` column."""
        return (
            integer_divide(F.col("traits"), F.lit(self._step())) % len(self.levels)
        ).cast("int")

    def look_up(
        self, values: Mapping[str, object], value_type: str = "double"
    ) -> Column:
        """Look up the value for a row's level, or null if absent. The map is embedded in the query as a literal."""
        entries = [
            {"place": self.levels.index(level), "value": value}
            for level, value in values.items()
        ]
        entry_array = array_literal(
            entries, f"array<struct<place: int, value: {value_type}>>"
        )
        return F.try_element_at(F.map_from_entries(entry_array), self.unpacked())

    def _step(self) -> int:
        return math.prod(len(trait.levels) for trait in TRAITS[: TRAITS.index(self)])


def _conditional_trait(name: str, conditions: Mapping[str, str]) -> Trait:
    """Build a trait whose level is determined by the first matching condition."""
    branches = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(conditions.values(), 1)
    )
    return Trait(name, f"CASE {branches} END", (UNKNOWN, *conditions))


def _keyword_trait(name: str, column: str, *keywords: str) -> Trait:
    return _conditional_trait(
        name, {keyword: f"contains({column}, '{keyword}')" for keyword in keywords}
    )


def _binned_trait(name: str, column: str, *edges: int) -> Trait:
    levels = [
        f"under {edges[0]}",
        *[f"{low} to {high}" for low, high in pairwise(edges)],
    ]
    conditions = {
        level: f"{column} < {edge}" for level, edge in zip(levels, edges, strict=True)
    }
    return _conditional_trait(
        name, conditions | {f"{edges[-1]} and over": f"{column} IS NOT NULL"}
    )


PAYMENT_TRAITS = (
    _keyword_trait("payment_method", "use_chip", "chip", "swipe", "online"),
    _binned_trait("hour", "hour", 3, 6, 9, 12, 15, 18, 21),
    _binned_trait("amount", "amount", 0, 3, 10, 30, 100, 300, 1000),
    _conditional_trait("errors", {"some": "errors <> ''", "none": "true"}),
    # Foreign transactions have a country in `merchant_state` and no zip; online transactions have neither.
    _conditional_trait(
        "place",
        {
            "domestic": "zip <> ''",
            "abroad": "merchant_state <> ''",
            "no address": "true",
        },
    ),
)
ACCOUNT_TRAITS = (
    _conditional_trait(
        "whereabouts", {"home state": "is_at_home", "away from home": "NOT is_at_home"}
    ),
    _conditional_trait(
        "payer",
        {
            "card owner": "client_id = owner_id",
            "not the card owner": "client_id <> owner_id",
        },
    ),
    _keyword_trait("card_type", "card_type", "prepaid", "debit", "credit"),
    _binned_trait("percent_of_limit", "percent_of_limit", 1, 10, 50),
    _binned_trait("customer_age", "age", 25, 45, 65),
)
TRAITS = PAYMENT_TRAITS + ACCOUNT_TRAITS

# Maps trait name -> level -> value.
LevelValues = dict[str, dict[str, float]]


def extract_payment_traits(transactions: DataFrame) -> DataFrame:
    """Return `id`, `mcc` and the `traits` derived from the transaction alone. Supports streaming DataFrames."""
    return _with_payment_traits(transactions).select("id", *FEATURE_COLUMNS)


def extract_account_traits(
    transactions: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Return `id`, `mcc` and the `traits` derived from the transaction, its card and its customer."""
    card_attributes = cards.select(
        F.col("id").alias("card_id"),
        F.col("client_id").alias("owner_id"),
        F.lower("card_type").alias("card_type"),
        cents(F.col("credit_limit")).alias("limit_cents"),
    )
    user_attributes = users.select(
        F.col("id").alias("client_id"),
        F.upper(F.trim("home_state")).alias("home"),
        "birth_year",
    )
    derived_columns = {
        "is_at_home": F.upper(F.trim("merchant_state")) == F.col("home"),
        "percent_of_limit": unrounded_pct(cents(F.col("amount")), F.col("limit_cents")),
        "age": F.year("date").cast("long") - F.col("birth_year"),
    }
    return (
        _with_payment_traits(transactions)
        .join(card_attributes, "card_id", "left")
        .join(user_attributes, "client_id", "left")
        .withColumns(derived_columns)
        .select(
            "id",
            sum([trait.packed() for trait in ACCOUNT_TRAITS], F.col("traits")).alias(
                "traits"
            ),
            "mcc",
        )
    )


def sum_weights_by_level(df: DataFrame, weight_col: str) -> LevelValues:
    """Sum `weight_col` by trait and level, omitting constant traits. The fixed levels bound the collected size."""
    level_indices = F.posexplode(
        F.array(*[trait.unpacked() for trait in TRAITS])
    ).alias("trait", "place")
    rows = (
        df.select(weight_col, level_indices)
        .groupBy("trait", "place")
        .agg(F.sum(weight_col))
        .collect()
    )
    totals: LevelValues = {}
    for trait_index, level_index, total in sorted(rows):
        totals.setdefault(TRAITS[trait_index].name, {})[
            TRAITS[trait_index].levels[level_index]
        ] = total
    return {trait: levels for trait, levels in totals.items() if len(levels) > 1}


def sum_level_values(values: LevelValues) -> Column:
    """Sum the values for a row's trait levels, treating missing values as 0."""
    terms = [
        F.zeroifnull(trait.look_up(values[trait.name]))
        for trait in TRAITS
        if trait.name in values
    ]
    return sum(terms, F.lit(0.0))


def with_category_value(df: DataFrame, category_values: DataFrame) -> DataFrame:
    """Add `category_value` through a null-safe left join on `mcc`, defaulting to 0 for unmatched rows."""
    lookup = category_values.select(F.col("mcc").alias("_code"), "category_value")
    joined = df.join(lookup, F.col("mcc").eqNullSafe(F.col("_code")), "left").drop(
        "_code"
    )
    return joined.fillna({"category_value": 0.0})


def _with_payment_traits(transactions: DataFrame) -> DataFrame:
    prepared = transactions.withColumns(
        {"hour": F.hour("date"), "use_chip": F.lower("use_chip")}
    )
    return prepared.withColumn(
        "traits", sum(trait.packed() for trait in PAYMENT_TRAITS)
    )
