"""Run NumPy code over the Arrow batches of a DataFrame."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillfold.session import ship_library

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, Iterable]

_CHUNK_LENGTH = 1024
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    rows: DataFrame, convert: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Turn the batches of each partition into rows of ``schema``, which ``convert`` yields by column."""
    target = _prepare_arrow_execution(rows.sparkSession, schema)

    def converted(batches: Batches) -> Batches:
        return (pa.record_batch(columns, schema=target) for columns in convert(batches))

    converted.__name__ = convert.__name__
    return rows.mapInArrow(converted, schema)


def map_groups(
    rows: DataFrame, key: str, convert: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Turn each group into rows of ``schema``. The caller sees to it that groups are of bounded size."""
    target = _prepare_arrow_execution(rows.sparkSession, schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.table(convert(group), schema=target), schema
    )


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[..., Iterable[Columns]],
    schema: str,
    *inputs: Column | str
) -> DataFrame:
    """Add the columns of ``schema``, replacing any of the same name. Only ``inputs`` go to Python.

    ``compute`` gets one Arrow array per input, and yields the new columns in as many parts as it likes.
    """
    target = _prepare_arrow_execution(rows.sparkSession, schema)

    def computed(*arrays):
        parts = [
            pa.record_batch(columns, schema=target) for columns in compute(*arrays)
        ]
        return pa.concat_batches(parts).to_struct_array()

    computed.__name__ = compute.__name__
    result = F.arrow_udf(computed, StructType.fromDDL(schema))(*inputs)
    return rows.withColumns({name: result[name] for name in target.names})


def sum_arrays(
    rows: DataFrame,
    summarise: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    large: bool = False,
) -> np.ndarray:
    """The sum of the arrays that ``summarise`` makes of each partition.

    They are added chunk by chunk on the executors, so only one array is ever collected. A ``large`` sum
    comes back in single precision, and Spark releases its shuffle at once.
    """
    precision = np.float32 if large else float

    def chunks(batches: Batches) -> Iterator[Columns]:
        values = np.asarray(summarise(batches), np.float32).ravel()
        starts = np.arange(0, len(values), _CHUNK_LENGTH)
        starts = starts[np.logical_or.reduceat(values != 0, starts)]
        yield {
            "start": starts,
            "chunk": [values[at : at + _CHUNK_LENGTH].tobytes() for at in starts],
        }

    def totals(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["chunk"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    chunk.as_py(), np.float32
                ).astype(float)
        yield {
            "start": list(sums),
            "chunk": [chunk.astype(precision).tobytes() for chunk in sums.values()],
        }

    schema = "start long, chunk binary"
    total = np.zeros(math.prod(shape), precision)
    summed = map_batches(
        map_batches(rows, chunks, schema).repartition("start"), totals, schema
    )
    for start, chunk in (summed.rdd if large else summed).collect():
        total[start : start + _CHUNK_LENGTH] = np.frombuffer(chunk, precision)
    if large:
        summed.rdd.cleanShuffleDependencies(blocking=True)
    return total.reshape(shape)


def prepare_executors(spark: SparkSession) -> None:
    """Make this library importable on executors where it is not installed, and keep batches small.

    The JVM and Python each hold several copies of a batch outside the heap. So unless the session sets
    its own limit, batches get 4 MB instead of Spark's 64.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, 4 * 2**20)
    ship_library(spark)


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    prepare_executors(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
