"""DuckDB SQL equivalent of the ``errors`` job's final result, computed over the full tables."""

from curbcast.plans.shared_sql import SCORED_HOURS

STREAM_FORECAST_ERRORS = f"""
WITH {SCORED_HOURS}
SELECT region, ds, buckets, actual, yhat, actual - yhat AS residual FROM scored"""
