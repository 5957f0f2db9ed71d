"""Reports on saved models, their files, their versions and their tracked runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.functions.names import (
    MODEL_KINDS,
    extract_model_kind,
    model_name,
    extract_region,
)
from curbcast.operators.model_files import (
    list_preprocessors,
    list_regional_models,
    list_unknown_files,
)
from curbcast.operators.ordering import with_previous_non_null
from curbcast.operators.run_metrics import parse_final_scores
from curbcast.operators.trees import compute_feature_usage, tree_depth
from curbcast.sources.model_store import ModelStore, load_models
from curbcast.sources.registry import ACTIVE, FINISHED, READY
from curbcast.sources.scratch import materialize, create_scratch_folder
from curbcast.sources.tables import read_table


def store_model_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all models to a model store and summarise the model pairs read back from it."""
    store = ModelStore(spark, output or create_scratch_folder(spark, "models"))
    for kind in MODEL_KINDS:
        store.save(load_models(spark, data_dir, kind))
    node_count = F.aggregate(
        "trees", F.lit(0).cast("long"), lambda acc, tree: acc + F.size(tree)
    )
    return store.pairs().select(
        REGION,
        *[
            model_name(F.lit(kind), REGION).alias(f"{kind}_name")
            for kind in MODEL_KINDS
        ],
        F.size("changepoints").alias("changepoint_count"),
        F.size("terms").alias("term_count"),
        F.size("trees").alias("tree_count"),
        node_count.alias("node_count"),
        F.zeroifnull(F.array_max(F.transform("trees", tree_depth))).alias("max_depth"),
        "intercept",
        "base_score",
    )


def tree_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features each region's saved trees split on."""
    return compute_feature_usage(read_table(spark, data_dir, "tree_models"))


def audit_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing preprocessors, unpaired models and unknown files for each training run."""
    model_files = read_table(spark, data_dir, "model_files")

    def label_problem(files: DataFrame, problem: str) -> DataFrame:
        region = F.col(REGION) if REGION in files.columns else F.lit(None).cast("long")
        labelled = files.withColumns({"problem": F.lit(problem), REGION: region})
        return labelled.select("training_id", "file_name", "problem", REGION)

    return (
        label_problem(
            list_preprocessors(model_files).filter(~F.col("is_present")),
            "missing_preprocessor",
        )
        .unionByName(
            label_problem(
                list_regional_models(model_files).filter(~F.col("is_paired")),
                "unpaired",
            )
        )
        .unionByName(label_problem(list_unknown_files(model_files), "unknown_file"))
    )


def read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tracked run with the final score parsed from its raw metric file."""
    return parse_final_scores(
        read_table(spark, data_dir, "tracking_runs"), REGION, "model_type"
    )


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model's latest READY version and that version's run status."""
    ready_version = F.when(F.col("status") == READY, F.col("model_version"))
    latest_versions = (
        read_table(spark, data_dir, "model_versions")
        .groupBy("model_name")
        .agg(
            extract_model_kind("model_name").alias("kind"),
            extract_region("model_name").alias(REGION),
            F.count("*").alias("versions"),
            F.max(ready_version).alias("ready_version"),
            F.max_by("run_id", ready_version).alias("run_id"),
        )
    )
    runs = read_table(spark, data_dir, "tracking_runs")
    statuses = runs.select("run_id", F.col("status").alias("run_status"))
    return latest_versions.join(statuses, "run_id", "left").select(
        *latest_versions.columns, "run_status"
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scored READY version with the previous one and flag each model's best."""
    runs = read_table(spark, data_dir, "tracking_runs")
    eligible_runs = runs.filter(
        (F.col("status") == FINISHED) & (F.col("lifecycle_stage") == ACTIVE)
    )
    scores = (
        parse_final_scores(eligible_runs)
        .select("run_id", F.col("region_mape").alias("mape"))
        .dropna()
    )
    ready_versions = read_table(spark, data_dir, "model_versions").filter(
        F.col("status") == READY
    )
    scored_versions = materialize(
        ready_versions.join(scores, "run_id").select(
            "model_name", "model_version", "run_id", "mape"
        )
    )

    version = F.col("model_version")
    best_version = F.min_by(version, F.struct("mape", -version))
    best_per_model = scored_versions.groupBy("model_name").agg(
        best_version.alias("best")
    )
    version_score = F.struct(version, "mape")
    with_previous = with_previous_non_null(
        scored_versions, "previous", ["model_name"], version, version_score
    )
    return with_previous.join(best_per_model, "model_name").select(
        *scored_versions.columns,
        F.col("previous.model_version").alias("previous_version"),
        (F.col("mape") - F.col("previous.mape")).alias("mape_change"),
        (version == F.col("best")).alias("is_best"),
    )
