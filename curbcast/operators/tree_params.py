"""Per-region hyperparameters for gradient-boosted trees."""

import json
import math
from dataclasses import asdict, dataclass, fields

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcast.columns import REGION

TUNED = "tuned"
DEFAULT = "default"
INVALID = "invalid"


@dataclass(frozen=True)
class TreeParams:
    """Boosting hyperparameters. The defaults apply to any that a tuned row omits."""

    n_estimators: int = 100
    learning_rate: float = 0.3
    max_depth: int = 6
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    reg_lambda: float = 1.0
    reg_alpha: float = 0.0

    def columns(self) -> dict[str, Column]:
        return {
            name: F.lit(value).cast(_SQL_TYPES[name])
            for name, value in asdict(self).items()
        }

    def text(self) -> str:
        """Serialize to the format of a parameter file's ``best_params`` column."""
        return repr(asdict(self))


# Fallback for regions without a tuned row.
UNTUNED_PARAMS = TreeParams(n_estimators=300, learning_rate=0.05, max_depth=6)

PARAM_NAMES = tuple(field.name for field in fields(TreeParams))
_SQL_TYPES = {
    field.name: "int" if field.type is int else "double" for field in fields(TreeParams)
}
_FRACTION_PARAMS = ("subsample", "colsample_bytree")


def read_params(text: str | None) -> TreeParams | None:
    """Parse hyperparameters from ``text``, returning None if they are invalid.

    The text must be a JSON object. Single quotes are treated as double quotes, and duplicate keys
    take their last value. Values must be finite and non-negative. Sampling fractions must be in
    (0, 1], and integer parameters must be integer literals between 1 and 2^31 - 1.
    """
    try:
        parsed = json.loads((text or "").replace("'", '"'), parse_constant=int)
        if isinstance(parsed, dict) and all(
            map(_is_valid_param, parsed, parsed.values())
        ):
            floats = {
                name: float(parsed[name])
                for name in parsed
                if _SQL_TYPES[name] != "int"
            }
            return TreeParams(**parsed | floats)
    except (ValueError, OverflowError, RecursionError):
        pass
    return None


def _is_valid_param(name: str, value: object) -> bool:
    if name not in PARAM_NAMES or type(value) not in (int, float):
        return False
    if _SQL_TYPES[name] == "int":
        return type(value) is int and 0 < value < 2**31
    return 0 < value <= 1 if name in _FRACTION_PARAMS else 0 <= value < math.inf


def parse_params(tuned_params: DataFrame) -> DataFrame:
    """Parse each region's first parameter file row into ``status`` and one column per parameter.

    Invalid text yields the status 'invalid' and null values instead of failing the job for all
    regions. Spark's built-in JSON parser would accept quoted numbers and trailing text.
    """
    arrow_types = {
        name: pa.int32() if dtype == "int" else pa.float64()
        for name, dtype in _SQL_TYPES.items()
    }

    @F.arrow_udf(", ".join(map(" ".join, _SQL_TYPES.items())))
    def parse(texts: pa.Array) -> pa.Array:
        parsed = map(read_params, texts.to_pylist())
        return pa.array(
            [vars(params) if params else {} for params in parsed],
            pa.struct(arrow_types),
        )

    by_region = tuned_params.filter(F.col(REGION).isNotNull()).groupBy(REGION)
    raw_params = by_region.agg(F.min_by("best_params", "line_no").alias("text"))
    status = F.when(F.col("params.n_estimators").isNull(), INVALID).otherwise(TUNED)
    return raw_params.withColumn("params", parse("text")).select(
        REGION, status.alias("status"), "params.*"
    )


def with_params(
    regions: DataFrame, tuned_params: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``status`` and hyperparameter columns to a DataFrame with one row per region.

    Regions without a tuned row get the status 'default' and ``UNTUNED_PARAMS``. With
    ``how="full"``, regions that appear only in the parameter file are also kept.
    """
    is_untuned = F.col("status").isNull()
    resolved_columns = {
        name: F.when(is_untuned, default).otherwise(F.col(name))
        for name, default in (
            {"status": F.lit(DEFAULT)} | UNTUNED_PARAMS.columns()
        ).items()
    }
    return regions.join(parse_params(tuned_params), REGION, how).withColumns(
        resolved_columns
    )
