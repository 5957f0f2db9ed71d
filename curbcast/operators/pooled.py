"""A single gradient-boosted model trained on all regions with MLlib.

Region volumes differ by orders of magnitude, so trees trained on raw counts would waste splits on
learning that scale. Counts are therefore normalized as deviations from the smoothed level, divided
by its square root (the standard deviation of a Poisson count of that size).

After normalization, the same fixed bins work for every region. MLlib would otherwise derive bins
from a sample, making the model depend on how the rows are partitioned.
"""

import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import LEVEL, PICKUPS, PREDICTION
from curbcast.operators.boosting import SEED
from curbcast.operators.features import MODEL_FEATURES
from curbcast.operators.tree_params import TreeParams
from curbcast.sources.files import Journal
from curbcast.sources.scratch import enable_checkpoints

POOLED_PARAMS = TreeParams(
    n_estimators=8, learning_rate=0.5, max_depth=5, min_child_weight=20.0
)
BINS = 24

# MLlib caches each partition's rows as objects, and a task scans them once per tree level.
TASK_ROWS = 250_000

_INPUTS = {name: f"_{name}_bin" for name in MODEL_FEATURES}
_IS_BINNED = {"ml_attr": {"type": "nominal", "num_vals": BINS}}


def fit_pooled(
    df: DataFrame, params: TreeParams = POOLED_PARAMS, seed: int = SEED
) -> PipelineModel:
    """Fit the model on causal features. Region is not a feature, and MLlib has no leaf penalties.

    The input is counted first to bound the rows per task, so it should be materialized.
    """
    input_cols = list(_INPUTS.values())
    train_df = _with_binned_features(df).select(
        *input_cols, _scaled_deviation(PICKUPS).alias("_target")
    )
    if (num_tasks := math.ceil(df.count() / TASK_ROWS)) > 1:
        cores = df.sparkSession.sparkContext.defaultParallelism
        train_df = train_df.repartition(cores * math.ceil(num_tasks / cores))
    regressor = GBTRegressor(
        featuresCol="_features",
        labelCol="_target",
        predictionCol="_boosted",
        maxIter=params.n_estimators,
        # MLlib's gradient of the squared error is twice the residual.
        stepSize=params.learning_rate / 2,
        maxDepth=params.max_depth,
        subsamplingRate=params.subsample,
        featureSubsetStrategy=str(float(params.colsample_bytree)),
        minInstancesPerNode=max(1, math.ceil(params.min_child_weight)),
        maxBins=BINS,
        seed=seed,
    )
    enable_checkpoints(df.sparkSession)
    assembler = VectorAssembler(inputCols=input_cols, outputCol="_features")
    return Pipeline(stages=[assembler, regressor]).fit(train_df)


def predict_pooled(df: DataFrame, model: PipelineModel) -> DataFrame:
    prediction = F.col(LEVEL) + F.col("_boosted") * _level_scale()
    return model.transform(_with_binned_features(df)).select(
        *df.columns, prediction.alias(PREDICTION)
    )


def save_pooled(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model, committing it as the current version only after the write completes."""
    journal = Journal(spark, f"{folder}/_commits")
    name = uuid.uuid4().hex
    model.save(f"{folder}/{name}")
    journal.write(journal.latest()[0] + 1, {"model": name})


def load_pooled(spark: SparkSession, folder: str) -> PipelineModel:
    _, commit = Journal(spark, f"{folder}/_commits").latest()
    if not commit:
        raise FileNotFoundError(f"no complete model at {folder}")
    return PipelineModel.load(f"{folder}/{commit['model']}")


def _level_scale() -> Column:
    return F.expr(f"sqrt(greatest({LEVEL}, 1D))")


def _scaled_deviation(name: str) -> Column:
    return (F.col(name) - F.col(LEVEL)) / _level_scale()


def _bin(name: str) -> Column:
    """Return a feature's bin index. Bins are narrow near typical values and wider in the tails."""
    if name == "day_of_week":
        position = F.col(name)
    elif name == LEVEL:
        position = 2 * F.log1p(name)
    elif name.startswith("rolling_std"):
        position = 6 * F.asinh(F.col(name) / _level_scale())
    else:
        position = 3 * F.asinh(2 * _scaled_deviation(name)) + BINS / 2
    return F.least(F.greatest(F.floor(position), F.lit(0)), F.lit(BINS - 1)).cast(
        "double"
    )


def _with_binned_features(df: DataFrame) -> DataFrame:
    bin_cols = [
        _bin(name).alias(column, metadata=_IS_BINNED)
        for name, column in _INPUTS.items()
    ]
    return df.select("*", *bin_cols)
