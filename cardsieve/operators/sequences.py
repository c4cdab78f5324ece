"""Skew-tolerant window computations over each key's history.

A plain window sends all rows of a key to one task, which is fine for regular keys. The history of
a hot key is split into slices: the window runs within each slice, and the contributions of the key's
other slices are merged in from a table with one row per slice. The result matches a plain window exactly.

The last order column identifies a row within its key. Rows that share a non-null value in it are
duplicates. They are deduplicated using the window's own sort, which avoids a separate shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.operators.measures import WindowMeasure, TrailingSum, sum_before
from cardsieve.operators.relational import sums
from cardsieve.operators.slicing import SlicePlan, plan_slices
from cardsieve.scratch import materialize


@dataclass(frozen=True)
class Sequences:
    """Window operations partitioned by `keys` and sorted ascending by `order`, for keys that fit in one task.

    Set `has_copies` to False if an earlier step has already deduplicated the rows.
    """

    keys: list[str]
    order: list[str]
    has_copies: bool = field(default=True, kw_only=True)

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Deduplicate and add one column per measure. Measure names must not collide with existing columns."""
        return _add_window_measures(
            df, self.keys, self.order, measures, self.has_copies
        ).drop("_is_first", "_is_last")

    def annotate_per(
        self, subkey: str, df: DataFrame, **measures: WindowMeasure
    ) -> DataFrame:
        """Apply `annotate` separately for each value of `subkey`. Later steps reuse its shuffle."""
        return Sequences([*self.keys, subkey], self.order).annotate(
            df.repartition(*self.keys), **measures
        )

    def trailing_sums(self, df: DataFrame, **sum_specs: TrailingSum) -> DataFrame:
        """Add one column per rolling integer sum. `df` must already be deduplicated.

        The first `order` column is the time: a non-null integer in the same unit as the window lengths.
        If keys may be sliced, at least one more order column must follow it.

        Each sum is the cumulative sum of `enters` minus that of `leaves`. These two expanding frames take
        one pass, whereas a sliding frame would be recomputed for every row.
        """
        window = Window.partitionBy(*self.keys).orderBy(self.order[0])

        def cumulative_sum(value: Column, delay: int) -> Column:
            return F.zeroifnull(
                F.sum(value).over(
                    window.rangeBetween(Window.unboundedPreceding, -delay)
                )
            )

        return df.withColumns(
            {
                name: cumulative_sum(spec.enters, spec.delay)
                - cumulative_sum(spec.leaves, spec.delay + spec.length)
                for name, spec in sum_specs.items()
            }
        )


@dataclass(frozen=True)
class SlicedSequences(Sequences):
    """Window operations for hot keys, with each key's slices distributed across tasks."""

    slicing: SlicePlan

    def annotate(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        return self._annotate(df, measures, wanted=F.lit(True))

    def annotate_per(
        self, subkey: str, df: DataFrame, **measures: WindowMeasure
    ) -> DataFrame:
        return annotate(df, [*self.keys, subkey], self.order, **measures)

    def trailing_sums(self, df: DataFrame, **sum_specs: TrailingSum) -> DataFrame:
        """Compute rolling sums by accumulating entry and exit deltas, so a window can span any number of slices.

        Delta rows are null in the other `order` columns, so they sort before data rows with the same time.
        """
        df = materialize(df.withColumn("_is_row", F.lit(True)), "hot-sequences")
        time_col = self.order[0]
        delta_cols = {name: f"_change_of_{name}" for name in sum_specs}
        deltas = df.select(
            *self.keys,
            _explode_sum_deltas(
                time_col, {delta_cols[name]: spec for name, spec in sum_specs.items()}
            ),
        )
        net_deltas = deltas.groupBy(*self.keys, time_col).agg(
            *sums(*delta_cols.values())
        )
        # Recompute slice boundaries, as a burst's exit deltas may fall in a range with no data rows.
        slice_plan = plan_slices(
            df.unionByName(deltas, allowMissingColumns=True), self.keys, self.order
        )
        annotated_df = replace(self, slicing=slice_plan or self.slicing)._annotate(
            df.unionByName(net_deltas, allowMissingColumns=True),
            {
                name: sum_before(F.col(delta_col))
                for name, delta_col in delta_cols.items()
            },
            wanted=F.col("_is_row"),
        )
        return annotated_df.drop("_is_row", *delta_cols.values())

    def _annotate(
        self, df: DataFrame, measures: dict[str, WindowMeasure], wanted: Column
    ) -> DataFrame:
        """Compute measures per slice, then merge in the partial results from other slices' boundary rows."""
        partition_cols = [*self.keys, "_slice"]
        is_boundary = F.col("_is_first") | F.col("_is_last")
        partial_df = _add_window_measures(
            self.slicing.spread(df),
            partition_cols,
            self.order,
            measures,
            self.has_copies,
        )
        sliced_df = materialize(
            partial_df.where(wanted | is_boundary), "sliced-sequences"
        )

        def compute_carry(name: str, measure: WindowMeasure) -> Column:
            is_summary_row = F.col("_is_first" if measure.looks_ahead else "_is_last")
            slice_result = F.max(
                F.when(is_summary_row, measure.merge(measure.value, F.col(name)))
            )
            return measure.scan(
                slice_result, _build_window(self.keys, ["_slice"], measure.descending)
            ).alias(name)

        carry_struct = F.struct(
            *[compute_carry(name, measure) for name, measure in measures.items()]
        ).alias("_far")
        carry_df = (
            sliced_df.where(is_boundary)
            .groupBy(*partition_cols)
            .agg(F.struct(*partition_cols).alias("_partition"), carry_struct)
        )
        # Safe to broadcast: there are at most MAX_SLICES boundaries, each accounting for at most two slices.
        carry_df = F.broadcast(carry_df.drop(*partition_cols))
        merged_cols = {
            name: measure.merge(F.col(name), F.col("_far")[name])
            for name, measure in measures.items()
        }
        return (
            sliced_df.where(wanted)
            .join(carry_df, F.struct(*partition_cols) == F.col("_partition"))
            .withColumns(merged_cols)
            .drop("_slice", "_is_first", "_is_last", "_partition", "_far")
        )


def apply_over_sequences(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    transform: Callable[[DataFrame, Sequences], DataFrame],
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` separately to regular keys and hot keys, and union the results.

    Without `keys`, all rows form one sequence. Hot keys are detected by sampling `df` or, if given,
    `like`: a cheaper DataFrame with a similar distribution. It affects load balancing, never results.
    `df` may be read more than once, so materialize it first if it is expensive to compute.
    """
    slice_plan = plan_slices(df if like is None else like, keys, order)
    if slice_plan is None:
        return transform(df, Sequences(keys, order))
    hot_df = df.where(slice_plan.is_hot)
    if slice_plan.is_flooded:
        hot_df = hot_df.dropDuplicates([*keys, *order])
    regular_result = transform(df.where(~slice_plan.is_hot), Sequences(keys, order))
    return regular_result.unionByName(
        transform(hot_df, SlicedSequences(keys, order, slice_plan))
    )


def annotate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    like: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Deduplicate and add one column per measure in a single `apply_over_sequences` step."""
    return apply_over_sequences(
        df,
        keys,
        order,
        lambda subset_df, sequences: sequences.annotate(subset_df, **measures),
        like,
    )


def _add_window_measures(
    df: DataFrame,
    partition_cols: list[str],
    order: list[str],
    measures: dict[str, WindowMeasure],
    has_duplicates: bool,
) -> DataFrame:
    """Within each partition, deduplicate if needed and add the measures, `_is_first` and `_is_last`."""
    descending = all(measure.descending for measure in measures.values())
    shared_window = _build_window(partition_cols, order, descending)
    previous_fn, next_fn = (F.lead, F.lag) if descending else (F.lag, F.lead)
    columns = {
        name: measure.scan(
            measure.value, _build_window(partition_cols, order, measure.descending)
        )
        for name, measure in measures.items()
    }
    columns["_is_first"] = previous_fn(F.lit(False), default=True).over(shared_window)
    columns["_is_last"] = next_fn(F.lit(False), default=True).over(shared_window)
    if not has_duplicates:
        return df.withColumns(columns)
    is_first_occurrence = F.coalesce(
        F.lag(order[-1]).over(shared_window) != F.col(order[-1]), F.lit(True)
    )
    return (
        df.withColumn("_is_new", is_first_occurrence)
        .where("_is_new")
        .drop("_is_new")
        .withColumns(columns)
    )


def _explode_sum_deltas(time_col: str, sum_specs: dict[str, TrailingSum]) -> Column:
    """Explode each row into one row per window entry or exit time, with the delta for each sum."""
    deltas_by_offset: dict[int, dict[str, Column]] = {}
    for name, spec in sum_specs.items():
        deltas_by_offset.setdefault(spec.delay, {})[name] = spec.enters
        deltas_by_offset.setdefault(spec.delay + spec.length, {})[name] = -spec.leaves
    delta_structs = [
        F.struct(
            (F.col(time_col) + offset).alias(time_col),
            *[
                deltas.get(name, F.lit(0)).cast("long").alias(name)
                for name in sum_specs
            ],
        )
        for offset, deltas in deltas_by_offset.items()
    ]
    return F.inline(F.array(*delta_structs))


def _build_window(
    partition_cols: list[str], order: list[str], descending: bool
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if descending else F.asc, order)
    )
