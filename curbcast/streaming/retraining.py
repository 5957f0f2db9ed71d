"""Monitor live forecast errors and retrain the models of regions that drift."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import REGION
from curbcast.functions.names import TREES, extract_model_kind, extract_region
from curbcast.operators.features import build_feature_rows
from curbcast.operators.hybrid import CAUSAL, MIN_FORECAST_ROWS
from curbcast.operators.scoring import score_predictions
from curbcast.operators.tails import (
    LIVE_ALPHA,
    build_incremental_features,
    series_tails,
)
from curbcast.operators.tree_params import INVALID, with_params
from curbcast.sources import schemas
from curbcast.sources.local import as_struct
from curbcast.sources.model_store import NUM_SHARDS, ModelStore, new_training_id
from curbcast.sources.registry import Registry, with_ready_version
from curbcast.sources.scratch import cached, materialize, scratch_scope
from curbcast.sources.stored import IdempotencyKey
from curbcast.streaming.job import ShardedJob

WAITING = "waiting"
BASELINE = "baseline"
STEADY = "steady"
RETRAINED = "retrained"
UNTRAINABLE = "untrainable"

_DRIFT_CHECKS_SCHEMA = """
    region BIGINT, batch_no BIGINT, model_version BIGINT, seen_rows BIGINT, window_rows BIGINT,
    mape DOUBLE, lag_mape DOUBLE, usual_mape DOUBLE, verdict STRING, training_id BIGINT
"""


@dataclass(frozen=True)
class DriftRule:
    """Drift detection thresholds, evaluated once ``window_rows`` errors have accumulated.

    A model's first window only sets its baseline error. A region has drifted if a later window's
    mean exceeds ``tolerance`` times the baseline, and is retrained once it has ``history_rows``.
    """

    window_rows: int = 96
    tolerance: float = 1.25
    history_rows: int = MIN_FORECAST_ROWS


class DriftRetrainingJob(ShardedJob):
    """Scores each incoming count against its one-step forecast, and retrains within the stream.

    Models are reloaded for every batch, so retrained models apply from the next batch. Counts older
    than their region's latest are not scored, but are used for training. Retrained models are
    registered and promoted to serving in the given registry, or in the job's own by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tuned_params: DataFrame,
        rule: DriftRule = DriftRule(),
        registry_path: str | None = None,
        shards: int = NUM_SHARDS,
    ):
        super().__init__(spark, folder, shards)
        self.tuned, self.rule = tuned_params, rule
        self.models = ModelStore(spark, f"{folder}/models", self.shards)
        self.registry = Registry(spark, registry_path or f"{folder}/registry")
        self.history = self.sharded_table("history", schemas.REGION_DEMAND)
        self.tails = self.sharded_table("tails", schemas.REGION_DEMAND)
        self.checks = self.table("checks", _DRIFT_CHECKS_SCHEMA)
        self.latest_checks = self.sharded_table("latest_checks", _DRIFT_CHECKS_SCHEMA)

    def start_from(
        self, model_pairs: DataFrame, versions: DataFrame | None = None
    ) -> None:
        """Initialize from existing models and optional registry versions. Only the first call applies."""
        self.models.save(model_pairs, IdempotencyKey("first models"))
        if versions is not None:
            self.registry.import_versions(versions)

    def take(self, batch: DataFrame, batch_key: IdempotencyKey) -> None:
        """Process a batch, committing drift checks before retraining so a replay reuses them."""
        with scratch_scope(), cached(batch) as counts:
            self.history.append(counts, batch_key)
            if not self.latest_checks.has_taken(batch_key):
                self.latest_checks.upsert(
                    self._check(counts, batch_key.number), [REGION], batch_key
                )
            checks = self.latest_checks.read_for(counts).filter(
                F.col("batch_no") == batch_key.number
            )
            self.checks.append(checks, batch_key)
            drifted = checks.filter(F.col("verdict") == RETRAINED)
            if first_row := drifted.first():
                self._retrain(drifted.select(REGION), batch_key, first_row.training_id)
            self.tails.fold(series_tails(counts), series_tails, batch_key)

    def read(self) -> DataFrame:
        """Return all drift checks, with the ``new_version`` from any retraining they triggered."""
        versions = self.registry.versions.read()
        tree_versions = versions.filter(
            extract_model_kind("model_name") == TREES
        ).select(
            extract_region("model_name").alias(REGION),
            "training_id",
            F.col("model_version").alias("new_version"),
        )
        checks = self.checks.read().join(tree_versions, [REGION, "training_id"], "left")
        return checks.drop("training_id")

    def _check(self, counts: DataFrame, batch_no: int) -> DataFrame:
        regions = counts.select(REGION).distinct()
        recent_counts = self.tails.read_for(regions).join(regions, REGION, "left_semi")
        features = materialize(
            build_incremental_features(recent_counts, counts, causal=True)
        )
        scores = score_predictions(
            CAUSAL.predict(features, self.models.pairs(regions)), REGION
        )
        previous_checks = self.latest_checks.read_for(regions).select(
            REGION, F.struct("*").alias("before")
        )
        last_verdict = F.col("before.verdict")
        pending_rows = F.when(
            last_verdict == WAITING, F.col("before.window_rows")
        ).otherwise(0)

        def weighted_mean(metric: str) -> Column:
            total = (
                F.col(metric) * F.col("test_rows")
                + F.zeroifnull(f"before.{metric}") * pending_rows
            )
            return total / (F.col("test_rows") + pending_rows)

        window_metrics = scores.join(previous_checks, REGION, "left").withColumns(
            {
                "batch_no": F.lit(batch_no).cast("long"),
                "seen_rows": F.col("test_rows") + F.zeroifnull("before.seen_rows"),
                "window_rows": F.col("test_rows") + pending_rows,
                "mape": weighted_mean("mape"),
                "lag_mape": weighted_mean("lag_mape"),
                "usual_mape": F.when(
                    last_verdict == BASELINE, F.col("before.mape")
                ).when(last_verdict != RETRAINED, F.col("before.usual_mape")),
            }
        )
        can_train = (F.col("seen_rows") >= self.rule.history_rows) & (
            F.col("status") != INVALID
        )
        verdict = (
            F.when(F.col("window_rows") < self.rule.window_rows, WAITING)
            .when(F.col("usual_mape").isNull(), BASELINE)
            .when(F.col("mape") <= F.col("usual_mape") * self.rule.tolerance, STEADY)
            .when(can_train, RETRAINED)
            .otherwise(UNTRAINABLE)
        )
        checks = with_params(window_metrics, self.tuned).withColumns(
            {"verdict": verdict, "training_id": F.lit(new_training_id())}
        )
        return (
            with_ready_version(checks, self.registry.versions.read(), TREES)
            .withColumnRenamed("trees_version", "model_version")
            .select(as_struct(_DRIFT_CHECKS_SCHEMA).names)
        )

    def _retrain(
        self, regions: DataFrame, batch_key: IdempotencyKey, training_id: int
    ) -> None:
        counts = self.history.read_for(regions).join(regions, REGION, "left_semi")
        features = materialize(
            build_feature_rows(counts, causal=True, alpha=LIVE_ALPHA)
        )
        self.models.save(
            CAUSAL.fit(features, with_params(regions, self.tuned)),
            batch_key,
            training_id,
        )
        self.registry.register_pairs(self.models.trained_pairs(regions))
        self.registry.serve(self.registry.versions_of(training_id))
