"""Skew-aware row numbers, ranks, medians and totals within groups.

A window function processes each group in a single task. That suits a store with fifty items, but
not a delivery service with millions or the chain's whole catalogue, so ``Groups`` counts rows first.
Groups of up to ``spark.tillfold.maxRowsPerTask`` rows use plain windows. Larger groups are split
across many tasks, which exchange only subtotals. Both strategies give exact results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfold.functions.arithmetic import coalesce_zero
from tillfold.operators.joins import broadcast_if_small, null_safe_join, join_lookup
from tillfold.operators.staging import stage, stage_and_measure
from tillfold.session import MAX_ROWS_PER_TASK, limit

Order = Sequence[Column | str]
Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Aggregated rows split into small and large groups. Methods add columns; ``rows`` returns a DataFrame."""

    by: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, by: Sequence[str]) -> "Groups":
        """Stage ``df`` and separate out the large groups. If ``by`` is empty, all rows form one group."""
        keys = tuple(by) or ("_only_group",)
        keyed = df if by else df.withColumn(keys[0], F.lit(0))
        staged, row_count = stage_and_measure(keyed, F.count("*"))
        max_rows = limit(df.sparkSession, MAX_ROWS_PER_TASK)
        if row_count <= max_rows:
            return cls(keys, staged)
        if not by:
            return cls(keys, staged.limit(0), staged)
        large_keys = broadcast_if_small(
            staged.groupBy(*keys).count().filter(F.col("count") > max_rows)
        )
        if large_keys.isEmpty():
            return cls(keys, staged)
        small, large = (
            null_safe_join(staged, large_keys, keys, how)
            for how in ("left_anti", "left_semi")
        )
        return cls(keys, small, large)

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups, including every column added so far."""
        return self.small if self.large is None else self.small.unionByName(self.large)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the given columns from all groups."""
        return self.rows.select(*columns)

    def staged(self) -> "Groups":
        """Stage the current result to avoid recomputing it when it is read more than once."""
        return self._apply(stage, stage)

    def with_columns(self, **columns: Column) -> "Groups":
        """Add columns computed from row-level expressions."""
        return self._apply(
            lambda df: df.withColumns(columns), lambda df: df.withColumns(columns)
        )

    def with_totals(self, *extra_keys: str, **aggregates: Column) -> "Groups":
        """Add aggregates over each row's group, optionally partitioned further by ``extra_keys``."""
        keys = [*self.by, *extra_keys]
        window = Window.partitionBy(*keys)
        return self._apply(
            lambda df: df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            ),
            lambda df: _add_totals_by_join(df, keys, aggregates),
        )

    def with_running_totals(self, order_by: Order, **amounts: Column) -> "Groups":
        """Add inclusive running totals of non-null amounts within each group, ordered by ``order_by``."""
        return self._apply(
            lambda df: _add_running_totals(df, self.by, order_by, amounts),
            lambda df: _add_running_totals_by_slice(df, self.by, order_by, amounts),
        )

    def with_position(self, name: str, order_by: Order) -> "Groups":
        """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
        return self.with_running_totals(order_by, **{name: F.lit(1)})

    def with_shared_rank(self, name: str, value: str, position: str) -> "Groups":
        """Add a rank in which rows tied on ``value`` get their mean ``position``, rounded down."""
        tie_bounds = self.with_totals(
            value, _first_place=F.min(position), _last_place=F.max(position)
        )
        return tie_bounds.with_columns(
            **{name: F.expr("int((_first_place + _last_place) div 2)")}
        )

    def with_twice_median(
        self, name: str, value: str, position: str, size: str
    ) -> "Groups":
        """Add twice each group's median: its two middle values summed, to keep comparisons exact.

        ``position`` numbers the group's ``size`` observations in ascending order of ``value``. If a
        row represents several observations, it is their cumulative count.
        """
        median_bounds = self.with_totals(
            _lower=F.expr(f"min(if(2 * `{position}` >= `{size}`, `{value}`, NULL))"),
            _upper=F.expr(f"min(if(2 * `{position}` > `{size}`, `{value}`, NULL))"),
        )
        return median_bounds.with_columns(
            **{name: F.expr("CAST(_lower AS DECIMAL(38,4)) + _upper")}
        )

    def _apply(self, small_fn: Step, large_fn: Step) -> "Groups":
        return Groups(
            self.by,
            small_fn(self.small),
            None if self.large is None else large_fn(self.large),
        )


def _add_totals_by_join(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    df = stage(df)
    totals = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return join_lookup(df.drop(*aggregates), totals, keys)


def _add_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Order, amounts: dict[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def _add_running_totals_by_slice(
    df: DataFrame, by: Sequence[str], order_by: Order, amounts: dict[str, Column]
) -> DataFrame:
    """Compute running totals within range partitions, then add the totals of the preceding partitions."""
    # Range boundaries are sampled, so stage the result to give every reader the same partition IDs.
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    staged, max_partition_id = stage_and_measure(partitioned, F.max("_slice"))
    keys = [*by, "_slice"]
    offset_cols = {name: f"_carried_{name}" for name in amounts}
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = staged.groupBy(*keys).agg(
        *(
            F.sum(F.sum(amount)).over(preceding_window).alias(offset_cols[name])
            for name, amount in amounts.items()
        )
    )
    # Only a partition's first group can start in an earlier one, so this has at most one row per partition.
    broadcast_offsets = F.broadcast(offsets.dropna(subset=list(offset_cols.values())))
    local_totals = _add_running_totals(
        staged.repartitionById(max_partition_id + 1, "_slice"), keys, order_by, amounts
    )
    return (
        null_safe_join(local_totals, broadcast_offsets, keys, "left")
        .withColumns(
            {name: F.col(name) + coalesce_zero(offset_cols[name]) for name in amounts}
        )
        .drop("_slice", *offset_cols.values())
    )
