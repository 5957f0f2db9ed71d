"""Tests for correct results when Spark retries partially completed tasks."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from curbcast.plans.feature_sets import causal_feature_sets
from curbcast.sources.stored import StoredTable
from tests.support import collect_sorted_tuples


def _fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits one batch."""

    def yield_with_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    return df.mapInArrow(yield_with_failure, df.schema)


def test_retried_write_stores_and_counts_rows_exactly_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert table.append(_fail_first_attempt(spark.range(0, 50_000, 1, 2))) == 50_000
    assert collect_sorted_tuples(
        table.read().agg(F.count("*"), F.count_distinct("id"))
    ) == [(50_000, 50_000)]
