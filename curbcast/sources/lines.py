"""Row numbering within files, for inputs where row order matters.

Large files remain split across tasks. The scan tags each row with its file position (file, split
and a monotonically increasing id), which is converted to a row number once the row count of each
split is known.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbcast.operators.joins import broadcast_if_small
from curbcast.session import configured
from curbcast.sources.scratch import materialize

_FILE_SPLIT_KEYS = ["file_name", "_split"]

# Prevent Spark from splitting a file or packing several files into one task.
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": str(2**43),
    "spark.sql.files.openCostInBytes": str(2**43),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add the file position columns ``file_name``, ``_split`` and ``_id`` to a file scan."""
    return scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    )


def assign_row_numbers(
    df: DataFrame, output_col: str, per_file: bool = False
) -> DataFrame:
    """Convert file positions to 1-based row numbers.

    Numbering continues across a folder's files in name order, unless ``per_file`` is set. The
    input must be materialized, because a second scan might split the files differently.
    """
    split_stats = df.groupBy(*_FILE_SPLIT_KEYS).agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last")
    )
    folder = F.regexp_replace("file_name", "[^/]*$", "")
    window = Window.partitionBy("file_name" if per_file else folder).orderBy(
        *_FILE_SPLIT_KEYS
    )
    offsets = split_stats.select(
        *_FILE_SPLIT_KEYS,
        (F.sum("_rows").over(window) - F.col("_last")).alias("_shift")
    )
    joined = df.join(broadcast_if_small(offsets), _FILE_SPLIT_KEYS)
    return joined.withColumn(output_col, F.col("_id") + F.col("_shift")).drop(
        "_split", "_id", "_shift"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's UTF-8 files as ``line_text`` rows with file positions."""
    scan_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return (
        with_file_position(scan_df)
        .withColumn("line_text", F.rtrim("value", F.lit("\r")))
        .drop("value")
    )


def with_header_flag(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` to numbered lines: true for the lowest ``line_no`` of each file."""
    first_lines = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    is_header = (F.col("line_no") == F.col("_first")).alias("is_header")
    return lines.join(broadcast_if_small(first_lines), "file_name").select(
        *lines.columns, is_header
    )


def read_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's first ``line_text``. Each task opens one file and stops after that line."""
    with configured(spark, _ONE_FILE_PER_TASK_CONF):
        limited = read_lines(spark, folder).select("file_name", "line_text").limit(1)
        # limit() plans a GlobalLimit over a per-task LocalLimit. Keep only the LocalLimit.
        local_limit = limited._jdf.logicalPlan().child()
        dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
        return materialize(
            DataFrame(dataset_cls.ofRows(spark._jsparkSession, local_limit), spark)
        )
