"""Batch and streaming readers for input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.sources import schemas
from curbcast.sources.files import is_file, glob_exists, split_location
from curbcast.sources.lines import assign_row_numbers, with_file_position
from curbcast.sources.local import as_struct
from curbcast.sources.scratch import materialize
from curbcast.sources.stored import CSV_OPTIONS, StoredTable

# Process a backlog in micro-batches of this size, so an interruption loses only part of the work.
BATCH_BYTES = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from a data folder using its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def is_csv(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a CSV file or a folder containing CSV files."""
    return location.endswith((".csv", ".csv.gz")) or glob_exists(
        spark, location + "/*.{csv,csv.gz}"
    )


def read_input(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a stage's output, plain Parquet, or CSV with a header.

    CSV columns are resolved by name. Passing the schema to the CSV reader would match them by
    position.
    """
    parent, name = split_location(spark, location)
    table = StoredTable(spark, location)
    parent_table = StoredTable(spark, parent)
    if table.version():
        df = table.read()
    elif name in parent_table.partitions():
        df = parent_table.read([name])
    elif glob_exists(spark, f"{location}/data"):
        raise FileNotFoundError(f"the table at {location} was never completed")
    elif is_csv(spark, location):
        df = spark.read.options(**CSV_OPTIONS).csv(location)
    else:
        return spark.read.schema(schema).parquet(location)
    return df.select(
        [F.col(field.name).cast(field.dataType) for field in as_struct(schema)]
    )


def read_tuned_params(spark: SparkSession, location: str) -> DataFrame:
    """Read tuned tree parameters. For CSV input, ``line_no`` is derived from the row order."""
    if not is_csv(spark, location):
        return read_input(spark, location, schemas.TUNED_PARAMS)
    df = read_input(spark, location, "region BIGINT, best_params STRING")
    return assign_row_numbers(materialize(with_file_position(df)), "line_no").drop(
        "file_name"
    )


def stream_files(
    spark: SparkSession, location: str, schema: str, **options: str
) -> DataFrame:
    """Stream the Parquet files at ``location`` as they arrive.

    ``options`` are passed to Spark's file source. If none are given, micro-batches are limited to
    ``BATCH_BYTES``.
    """
    if is_file(spark, location):
        # The file source accepts a folder or a glob pattern, but not the path of a single file.
        location = f"{location[:-1]}[{location[-1]}]"
    options = options or {"maxBytesPerTrigger": str(BATCH_BYTES)}
    return spark.readStream.schema(schema).options(**options).parquet(location)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from a data folder as a file stream."""
    return stream_files(spark, table_path(data_dir, name), schemas.TABLES[name])
