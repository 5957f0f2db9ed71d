"""Classify the files listed in training output folders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.functions.names import (
    extract_model_kind,
    extract_model_name,
    extract_region,
)

# Maps each folder-level preprocessor file to the artifact name it is logged under.
PREPROCESSOR_FILES = {
    "scaler.bin": "scaler_preprocessor",
    "clusterer.bin": "kmeans_cluster_model",
}


def list_regional_models(listing: DataFrame) -> DataFrame:
    """List model files with their ``kind`` and ``region``.

    ``is_paired`` is true when the training run has both model kinds for that region.
    """
    named_df = listing.withColumn("model_name", extract_model_name("file_name")).dropna(
        subset="model_name"
    )
    files = named_df.select(
        "training_id",
        "file_name",
        extract_model_kind("model_name").alias("kind"),
        extract_region("model_name").alias(REGION),
    )
    window = Window.partitionBy("training_id", REGION)
    return files.withColumn(
        "is_paired", F.min("kind").over(window) != F.max("kind").over(window)
    )


def list_preprocessors(listing: DataFrame) -> DataFrame:
    """Return one row per training run and expected preprocessor, with an ``is_present`` flag."""
    artifacts = F.map_from_arrays(
        F.lit(list(PREPROCESSOR_FILES)), F.lit(list(PREPROCESSOR_FILES.values()))
    )
    expected = (
        listing.select("training_id")
        .distinct()
        .select("training_id", F.explode(artifacts).alias("file_name", "artifact"))
    )
    found = listing.filter(F.col("file_name").isin(*PREPROCESSOR_FILES)).withColumn(
        "is_present", F.lit(True)
    )
    return expected.join(found, ["training_id", "file_name"], "left").fillna(
        {"is_present": False}
    )


def list_unknown_files(listing: DataFrame) -> DataFrame:
    return listing.filter(
        extract_model_name("file_name").isNull()
        & ~F.col("file_name").isin(*PREPROCESSOR_FILES)
    )
