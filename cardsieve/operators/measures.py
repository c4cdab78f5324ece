"""Window measure definitions for ordered sequences; see `sequences` for how to apply them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowMeasure:
    """A window function of `value` over preceding or following rows, with mergeable partial results.

    `scan` evaluates it over an ordered window. `merge` combines two partial results, taking the one
    closer to the current row first.
    """

    value: Column
    scan: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    descending: bool = False


def previous_value(value: Column) -> WindowMeasure:
    """Return a lag measure, which is null for a key's first row. `value` must be non-null."""
    return WindowMeasure(
        value, lambda column, window: F.lag(column).over(window), F.coalesce
    )


def next_value(value: Column) -> WindowMeasure:
    """Return a lead measure, which is null for a key's last row. `value` must be non-null."""
    return WindowMeasure(
        value,
        lambda column, window: F.lead(column).over(window),
        F.coalesce,
        looks_ahead=True,
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum non-null value over preceding rows."""
    return WindowMeasure(
        value,
        lambda column, window: F.max(column).over(_preceding_rows(window)),
        F.greatest,
    )


def min_after(value: Column) -> WindowMeasure:
    """Return a measure for the minimum non-null value over following rows. A descending scan keeps the cost linear."""
    return WindowMeasure(
        value,
        lambda column, window: F.min(column).over(_preceding_rows(window)),
        F.least,
        looks_ahead=True,
        descending=True,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, or 0 if there are none."""
    return WindowMeasure(
        value,
        lambda column, window: F.zeroifnull(
            F.sum(column).over(_preceding_rows(window))
        ),
        lambda partial_sum, offset: F.zeroifnull(partial_sum) + offset,
    )


@dataclass(frozen=True)
class TrailingSum:
    """A rolling sum: each row adds `enters` at time + `delay` and subtracts `leaves` at time + `delay` + `length`."""

    length: int
    enters: Column
    leaves: Column
    delay: int = 0


def trailing_sum(length: int, value: Column, delay: int = 0) -> TrailingSum:
    """Define a rolling sum over rows with a time in (time - delay - length, time - delay], including ties."""
    return TrailingSum(length, value, value, delay)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
