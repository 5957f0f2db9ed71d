"""DuckDB SQL equivalents of the ``trips`` jobs' final results, computed over the full tables."""

from curbcast.plans.shared_sql import IS_VALID, TRIP_COUNTS

STREAM_CLEAN_TRIPS = f"""
SELECT source_file, tpep_pickup_datetime, pickup_longitude, pickup_latitude
FROM trips WHERE {IS_VALID}"""

STREAM_PICKUP_COUNTS = f"WITH {TRIP_COUNTS} FROM trip_counts"
