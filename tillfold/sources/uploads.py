"""Parse manually maintained CSV files and workbooks in parallel, using each file's own header."""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillfold.operators.staging import stage_and_measure
from tillfold.session import get_task_count
from tillfold.sources import file_formats
from tillfold.sources.file_formats import FILE_COLUMNS, read_validated
from tillfold.sources.listing import RAISE, FileTree, is_readable
from tillfold.sources.tables import SCHEMAS, empty_table, has_table, read_table

# Pickle the parsers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_formats)

# Store ID assigned to every row when the input does not specify any store.
DEFAULT_STORE_ID = 1
_TEXT_COLUMNS = (*FILE_COLUMNS, "missing_columns", "problem")
_RECORDS_PER_BATCH = 20_000


def read_uploads(spark: SparkSession, path: str, on_error: str = RAISE) -> DataFrame:
    """Read the ``upload_files`` table under ``path`` if it exists, otherwise the raw files at ``path``."""
    if not is_readable(spark, path, on_error):
        return empty_table(spark, SCHEMAS["upload_files"])
    if has_table(spark, path, "upload_files"):
        return read_table(spark, path, "upload_files")
    return read_upload_folder(spark, path)


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or every file under a directory, into the ``upload_files`` schema.

    Store IDs come from ``store_id=<n>`` partition directories and are null for files outside them.
    If there are no such directories, all files get ``DEFAULT_STORE_ID``. ``file_id`` is a hash of the path.
    """
    has_stores_expr = F.expr("count_if(contains(path, '/store_id=')) > 0")
    if tree := FileTree.at(spark, path):
        paths_df, has_stores = stage_and_measure(tree.paths(spark), has_stores_expr)
        files_df = tree.read(paths_df)
    else:
        files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
        [has_stores] = files_df.agg(has_stores_expr).first()
    store_id_expr = (
        r"try_cast(regexp_substr(path, r'(?<=/store_id=)-?\d+(?=/)') AS BIGINT)"
    )
    return files_df.selectExpr(
        "xxhash64(path) AS file_id",
        f"bigint({store_id_expr if has_stores else DEFAULT_STORE_ID}) AS store_id",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS uploaded_at",
        "content AS file_bytes",
    )


def with_format(files_df: DataFrame) -> DataFrame:
    """Add ``file_format``: xlsx for names ending in ``.xlsx`` (case-insensitive), otherwise csv."""
    format_expr = "if(endswith(lower(file_name), '.xlsx'), 'xlsx', 'csv')"
    return files_df.withColumn("file_format", F.expr(format_expr))


def parse_uploads(files_df: DataFrame, format_filter: str | None = None) -> DataFrame:
    """Parse files into raw records with file metadata, optionally restricted to ``format_filter``.

    ``row_no`` numbers each file's records from 1. Every file also gets a status row (row 0) with no
    data values, reporting its ``missing_columns`` or the ``problem`` that made it unreadable. An
    unreadable file produces only its status row and does not affect other files.
    """
    files_df = with_format(files_df)
    # Parsing costs far more than shuffling the bytes, so repartition first to balance the load.
    num_partitions = max(
        files_df.rdd.getNumPartitions(), get_task_count(files_df.sparkSession)
    )
    if format_filter:
        files_df = files_df.filter(F.col("file_format") == format_filter)
    files_df = files_df.repartition(num_partitions, "file_id")
    metadata_schema = files_df.drop("file_bytes").schema

    def iter_file_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield status and data rows, each prefixed with its file's index in the batch."""
        empty_record = [0] + [None] * len(FILE_COLUMNS)
        for index, file_format in enumerate(batch["file_format"].to_pylist()):
            try:
                if not batch["store_id"][index].is_valid:
                    raise ValueError("the file is in no store's folder")
                missing_columns, records = read_validated(
                    batch["file_bytes"][index].as_py() or b"", file_format
                )
            except MemoryError:
                raise
            except Exception as error:
                yield index, *empty_record, None, f"{type(error).__name__}: {error}"
                continue
            yield index, *empty_record, ",".join(missing_columns), None
            for record in records:
                yield index, *record, None, None

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_file_rows(batch)
            while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                file_indexes, row_numbers, *text_columns = zip(*chunk)
                parsed = batch.drop_columns("file_bytes").take(list(file_indexes))
                parsed = parsed.append_column(
                    "row_no", pa.array(row_numbers, pa.int32())
                )
                for name, values in zip(_TEXT_COLUMNS, text_columns):
                    parsed = parsed.append_column(name, pa.array(values, pa.string()))
                yield parsed

    parsed_fields = [StructField("row_no", IntegerType())]
    parsed_fields += [StructField(name, StringType()) for name in _TEXT_COLUMNS]
    return files_df.mapInArrow(
        parse_batches, StructType(metadata_schema.fields + parsed_fields)
    )
