"""Crash-safe incremental merges into a Parquet table, at a cost proportional to the batch size."""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.folders import Folder
from tillfold.operators.joins import null_safe_join, split_join_candidates
from tillfold.sources.tables import empty_table

# Merges DataFrames, oldest first. Must be associative: pre-merging adjacent parts gives the same result.
MergeFunction = Callable[[Sequence[DataFrame]], DataFrame]

_PARTS_PER_COMPACTION = 8


class _Part(NamedTuple):
    """A named folder holding the batches from ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    batch_id: str
    name: str


class SavedTable:
    """A single-writer, merge-on-read table to which each batch appends a part.

    A part is written under ``<folder>/parts`` and becomes visible once its commit marker exists in
    ``<folder>/applied``, so each batch is atomic. To limit the part count, every eight parts covering the
    same number of batches are compacted into one. Files are never modified or deleted, so concurrent
    reads are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: MergeFunction,
        partition_by: str | None = None,
        batches_are_folded: bool = True,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.fold = merge_fn
        self.partition_by = partition_by
        self.batches_are_folded = batches_are_folded
        self._parts, self._applied = (
            Folder(spark, folder) / name for name in ("parts", "applied")
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot, applying ``key_filter`` to each part before merging."""
        return self._folded(self._current(), key_filter)

    def applied_batches(self) -> list[str]:
        """List the IDs of all committed batches, oldest first."""
        return [part.batch_id for part in self._committed() if part.batch_id]

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or interrupted writes. Safe to delete while no job runs."""
        active_names = {part.name for part in self._current()}
        return [
            (self._parts / name).path
            for name in self._parts.names()
            if name not in active_names
        ]

    def merge(
        self, batch: DataFrame, batch_id: str | None = None, is_gathered: bool = False
    ) -> None:
        """Commit a batch, skipping it if its ``batch_id`` has already been committed.

        Set ``is_gathered`` to skip the shuffle when the batch is already clustered by the partition column.
        """
        batch_id = batch_id or uuid.uuid4().hex
        if not re.fullmatch(r"[0-9A-Za-z-]+", batch_id):
            raise ValueError(
                f"A batch id may hold only letters, digits and hyphens, not {batch_id!r}"
            )
        applied_ids = self.applied_batches()
        if batch_id not in applied_ids:
            self._compact()
            self._commit(
                batch, len(applied_ids), len(applied_ids) + 1, batch_id, is_gathered
            )

    def _compact(self) -> None:
        while (
            len(candidates := self._current()[-_PARTS_PER_COMPACTION:])
            == _PARTS_PER_COMPACTION
        ):
            if len({part.end - part.first for part in candidates}) > 1:
                return
            self._commit(
                self._folded(candidates, lambda df: df),
                candidates[0].first,
                candidates[-1].end,
                batch_id="",
            )

    def _commit(
        self,
        df: DataFrame,
        first: int,
        end: int,
        batch_id: str,
        is_gathered: bool = False,
    ) -> None:
        name = f"{first}.{end}.{batch_id}.{uuid.uuid4().hex}"
        df = df.to(self._nothing().schema)
        output_df = (
            df.hint("rebalance", self.partition_by)
            if self.partition_by and not is_gathered
            else df
        )
        output_df.write.parquet(
            (self._parts / name).path, partitionBy=self.partition_by, compression="zstd"
        )
        self._applied.mark(name)

    def _committed(self) -> list[_Part]:
        fields = ((*name.split("."), name) for name in self._applied.names())
        parts = (
            _Part(int(first), int(end), batch_id, name)
            for first, end, batch_id, _, name in fields
        )
        return sorted(parts, key=lambda part: (part.first, -part.end))

    def _current(self) -> list[_Part]:
        active_parts: list[_Part] = []
        for part in self._committed():
            if not active_parts or part.first == active_parts[-1].end:
                active_parts.append(part)
        return active_parts

    def _folded(
        self, parts: Sequence[_Part], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        empty_df = self._nothing()
        dfs = [
            key_filter(reader.parquet((self._parts / part.name).path)) for part in parts
        ] or [empty_df]
        is_merged = len(dfs) == 1 and self.batches_are_folded
        return (dfs[0] if is_merged else self.fold(dfs)).select(*empty_df.columns)

    def _nothing(self) -> DataFrame:
        return empty_table(self.spark, self.schema)


def appending(parts: Sequence[DataFrame]) -> DataFrame:
    """Union all parts, tagging each row with its part index in ``_part``."""
    indexed_dfs = (
        df.withColumn("_part", F.lit(index)) for index, df in enumerate(parts)
    )
    return reduce(DataFrame.unionByName, indexed_dfs)


def upsert_by_key(*keys: str) -> MergeFunction:
    """Return a merge function in which a batch's rows replace all earlier rows with the same ``keys``."""

    def upsert(parts: Sequence[DataFrame]) -> DataFrame:
        df = appending(parts)
        latest_part_by_key = (
            df.filter("_part > 0").groupBy(*keys).agg(F.max("_part").alias("_newest"))
        )
        return null_safe_join(df, latest_part_by_key, keys, "left").filter(
            "_part = coalesce(_newest, 0)"
        )

    return upsert


def reaggregate_with(aggregate_fn: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Return a merge function that unions all batches and reaggregates them with ``aggregate_fn``."""
    return lambda parts: aggregate_fn(reduce(DataFrame.unionByName, parts))


def sum_by_key(*keys: str, latest: Sequence[str] = ()) -> MergeFunction:
    """Return a merge function that sums by ``keys``, taking the maximum for the ``latest`` columns."""

    def aggregate(df: DataFrame) -> DataFrame:
        value_columns = (name for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(
            *(
                (F.max if name in latest else F.sum)(name).alias(name)
                for name in value_columns
            )
        )

    return reaggregate_with(aggregate)


def merge_changed_keys(merge_fn: MergeFunction, *keys: str) -> MergeFunction:
    """Wrap ``merge_fn`` so most rows of the oldest part skip the shuffle if no later part has their ``keys``.

    Each part must already be merged, and ``merge_fn`` must only combine rows with equal keys.
    """

    def merge_deltas(parts: Sequence[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = parts
        if not delta_dfs:
            return base_df
        candidate_df, unchanged_df = split_join_candidates(
            base_df, appending(delta_dfs), keys
        )
        return unchanged_df.unionByName(merge_fn([candidate_df, *delta_dfs]))

    return merge_deltas
