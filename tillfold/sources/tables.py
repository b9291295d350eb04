"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillfold.folders import Folder

SCHEMAS = {
    "till_rows": (
        "export_id bigint, line_no bigint, store_id bigint, till_id bigint,"
        " exported_at timestamp_ntz, sale_date string, item_name string, category string,"
        " quantity string, unit_price string, remark string"
    ),
    "upload_files": (
        "file_id bigint, store_id bigint, file_name string, uploaded_at timestamp_ntz,"
        " file_bytes binary"
    ),
    "outlets": "store_id bigint, store_name string, sales_area string, lang string",
    "run_requests": (
        "request_id bigint, store_id bigint, requested_at timestamp_ntz, command string,"
        " lang string, week_end string"
    ),
    "dish_descriptions": "item_name string, description string",
    "wordings": "text_key string, lang string, wording string",
}
UNIT_COSTS_SCHEMA = "item_name string, valid_from date, unit_cost decimal(18,4)"
# Subdirectory where the load job writes typed sales, partitioned by date.
TYPED_SALES_TABLE = "sales"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return Folder(spark, table_path(data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def has_sales(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains raw till rows or previously loaded typed sales."""
    return (
        has_table(spark, data_dir, "till_rows")
        or (Folder(spark, data_dir) / TYPED_SALES_TABLE).is_claimed()
    )


def sales_path(spark: SparkSession, data_dir: str) -> str:
    """Return the ``till_rows`` path, or the typed sales path if only typed sales exist."""
    use_typed_sales = not has_table(spark, data_dir, "till_rows") and has_sales(
        spark, data_dir
    )
    return (
        f"{data_dir}/{TYPED_SALES_TABLE}"
        if use_typed_sales
        else table_path(data_dir, "till_rows")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read the named table as a file stream, splitting any backlog into size-limited micro-batches."""
    # The default maxFileAge would skip newly copied files with a modification time over a week old.
    options = {"maxBytesPerTrigger": bytes_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    path = table_path(data_dir, name)
    # The streaming file source rejects a single file path but accepts a glob matching only that file.
    return reader.parquet(
        path if Folder(spark, path).is_folder() else f"{path[:-1]}[{path[-1]}]"
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema, in a form Spark can optimize away."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))").limit(
        0
    )
