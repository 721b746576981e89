"""Window aggregates and as-of joins over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskflow.checkpoints import checkpoint_with_metrics
from riskflow.frames import alias_columns

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Running:
    """A running aggregate: the ``F.sum`` or ``F.max`` of a value over the window frame given by ``span``."""

    function: Callable[[Column | str], Column]
    value: Column | str
    span: tuple[int, int] = CUMULATIVE_FRAME

    @classmethod
    def count(cls, span: tuple[int, int] = CUMULATIVE_FRAME) -> "Running":
        """Count the rows in the window frame. The default frame gives the row number within the group."""
        return cls(F.sum, lit(1), span)

    def combine(self, local_col: str, other_slices_col: str) -> Column:
        if self.span == UNBOUNDED_FRAME:
            return coalesce(other_slices_col, local_col)
        if self.function is F.sum:
            return zeroifnull(other_slices_col) + zeroifnull(local_col)
        return greatest(other_slices_col, local_col)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    /,
    **aggregates: Running,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and ordered by ``order``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned into evenly sized
    slices and each slice is windowed independently. For a group that spans slices, the result is combined with the
    totals of its other slices. Only a slice's first and last group can cross a boundary, so at most two rows per slice
    are broadcast.
    """
    range_partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    sliced_df, metrics = checkpoint_with_metrics(
        range_partitioned_df, last_slice=F.max("_slice")
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local_aggs = {
        name: agg.function(agg.value).over(slice_window.rowsBetween(*agg.span))
        for name, agg in aggregates.items()
    }
    if not metrics["last_slice"]:
        # Spark put all rows in a single partition, so skip the second shuffle.
        return sliced_df.coalesce(1).withColumns(local_aggs).drop("_slice")

    repartitioned_df = sliced_df.repartitionById(metrics["last_slice"] + 1, "_slice")
    partial_df = repartitioned_df.withColumns(local_aggs).withColumn(
        "_part", struct(*keys, "_slice")
    )
    joined_df = partial_df.join(
        broadcast(_aggregate_other_slices(sliced_df, keys, aggregates)), "_part", "left"
    )
    combined_df = joined_df.withColumns(
        {name: agg.combine(name, f"_others.{name}") for name, agg in aggregates.items()}
    )
    return combined_df.drop("_slice", "_part", "_others")


def _aggregate_other_slices(
    sliced_df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Running]
) -> DataFrame:
    """Compute the cross-slice aggregates for each slice of every group that spans multiple slices."""
    slice_aggs = {name: agg.function(agg.value) for name, agg in aggregates.items()}
    totals_df = sliced_df.groupBy(*keys, "_slice").agg(*alias_columns(slice_aggs))
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(*PRECEDING_FRAME)
    all_slices = group_window.rowsBetween(*UNBOUNDED_FRAME)
    cross_slice_aggs = {
        name: agg.function(name).over(
            all_slices if agg.span == UNBOUNDED_FRAME else preceding_slices
        )
        for name, agg in aggregates.items()
    }
    cross_slice_df = totals_df.select(
        struct(*keys, "_slice").alias("_part"),
        struct(*alias_columns(cross_slice_aggs)).alias("_others"),
        F.count("*").over(all_slices).alias("slices"),
    )
    return cross_slice_df.filter("slices > 1").drop("slices")


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_order: Sequence[str],
    state_order: Sequence[str],
) -> DataFrame:
    """Add a ``state`` struct to each event: the latest state with the same ``keys`` at or before the event time.

    Each ordering names a time column followed by a bigint tiebreaker. Events and states are unioned into one timeline,
    so the cost is that of sorting them, regardless of how many states a key has.
    """

    def build_sort_keys(
        time_col: str, tiebreaker_col: str, is_event: bool
    ) -> dict[str, Column]:
        return {
            "_time": col(time_col),
            "_is_event": lit(is_event),
            "_tie": col(tiebreaker_col),
        }

    state = struct(
        *state_order, *(name for name in states.columns if name not in state_order)
    )
    changes_df = states.select(
        *keys, *alias_columns(build_sort_keys(*state_order, False)), state.alias("_new")
    )
    timeline_df = events.withColumns(build_sort_keys(*event_order, True)).unionByName(
        changes_df, allowMissingColumns=True
    )
    forward_filled_df = with_running_aggregates(
        timeline_df, keys, ["_time", "_is_event", "_tie"], state=Running(F.max, "_new")
    )
    return forward_filled_df.filter("_is_event").drop(
        "_time", "_is_event", "_tie", "_new"
    )
