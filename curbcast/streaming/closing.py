"""Finalized 15-minute counts for consumers that cannot handle updates.

A watermark is unsuitable here: it tracks the maximum event time, so one meter with a bad clock
would close decades of buckets; it silently drops late rows; and it emits nothing for empty buckets.
Instead, a persisted cutoff slot (``frontier``) separates closed buckets from open ones.
"""

import math
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcast.columns import ARRIVED_AT, LATITUDE, LONGITUDE, PICKUPS, REGION, TIME
from curbcast.functions.clock import (
    QUARTER_HOUR,
    floor_time,
    time_to_slot,
    slot_to_time,
)
from curbcast.operators.cleaning import select_valid_pickups, valid_trips
from curbcast.operators.regions import Regions, with_region
from curbcast.operators.series import Series, count_by_bucket
from curbcast.plans.extraction import load_saved_regions
from curbcast.sources import schemas
from curbcast.sources.scratch import cached, create_scratch_folder
from curbcast.sources.stored import IdempotencyKey
from curbcast.sources.tables import stream_table
from curbcast.streaming.job import TableJob

GRACE_PERIOD = timedelta(minutes=30)

# Trips are reported at drop-off, so closing by arrival time needs a longer grace period.
ARRIVAL_GRACE_PERIOD = timedelta(hours=2)

# A slot is confirmed once enough trips fall in the CONFIRMATION_WINDOW_SLOTS starting at it: at least
# this many, and this fraction of an average bucket per full or partial day since the last confirmed slot.
MIN_CONFIRMING_TRIPS = 3
CONFIRMING_TRIP_RATIO = 0.25
CONFIRMATION_WINDOW_SLOTS = 24

_SLOTS_PER_DAY = 96
_BY_MINUTE = Series(minutes=1)


class EventTimeBucketJob(TableJob):
    """Appends each region's 15-minute count exactly once when the bucket closes, including zeros.

    The frontier tracks the latest confirmed event time minus a grace period. It is computed from
    all trips in ``open``, across batches, and crosses a gap only if enough trips confirm it.
    Trips before the frontier, or with a null timestamp, are routed to ``late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        regions: Regions,
        grace: timedelta = GRACE_PERIOD,
    ):
        super().__init__(spark, folder)
        self.regions = regions
        self.grace_minutes = math.ceil(grace / timedelta(minutes=1))
        self.closed = self.table("closed", f"{schemas.REGION_DEMAND}, batch_no BIGINT")
        self.late = self.table(
            "late", f"{schemas.PICKUPS}, region BIGINT, batch_no BIGINT"
        )
        self.open = self.table("open", schemas.REGION_DEMAND)

    def prepare(self, trips: DataFrame) -> DataFrame:
        return with_region(select_valid_pickups(trips), self.regions).drop(
            "squared_distance"
        )

    def take(self, batch: DataFrame, batch_key: IdempotencyKey) -> None:
        """Process a batch, committing ``open`` and its frontier last so replays are deterministic."""
        if self.open.has_taken(batch_key):
            return
        state = self.open.note()
        batch_no = F.lit(batch_key.number).cast("long")
        is_late = F.col(TIME).isNull() | (
            time_to_slot(TIME) < self._frontier_met(state)
        )
        with cached(batch) as trips:
            self.late.append(
                trips.filter(is_late).withColumn("batch_no", batch_no), batch_key
            )
            new_counts = count_by_bucket(trips.filter(~is_late), _BY_MINUTE)
            with cached(
                _sum_pickups_by_bucket(self.open.read().unionByName(new_counts), 1)
            ) as minute_counts:
                slots, state = self._advance(trips, minute_counts, state)
                is_closed = time_to_slot(TIME) < state.get("frontier", 0)
                closed_counts = _sum_pickups_by_bucket(
                    minute_counts.filter(is_closed).unionByName(self._zeros(slots))
                )
                self.closed.append(
                    closed_counts.withColumn("batch_no", batch_no), batch_key
                )
                self.open.replace(minute_counts.filter(~is_closed), batch_key, state)

    def read(self) -> DataFrame:
        return self.closed.read()

    def reconcile(self) -> DataFrame:
        """Return every bucket with its ``late_trips`` count; ``batch_no`` is null for open buckets."""
        late_counts = count_by_bucket(self.late.read()).withColumnRenamed(
            PICKUPS, "late_trips"
        )
        buckets = self.read().unionByName(
            _sum_pickups_by_bucket(self.open.read()), allowMissingColumns=True
        )
        return buckets.join(late_counts, [REGION, TIME], "full").fillna(
            0, [PICKUPS, "late_trips"]
        )

    def _frontier_met(self, state: dict) -> Column:
        """Return the frontier in effect when a trip arrives."""
        return F.lit(state.get("frontier", 0))

    def _advance(
        self, trips: DataFrame, minute_counts: DataFrame, state: dict
    ) -> tuple[range, dict]:
        """Return the slots to close and the updated state.

        Collects one total per open 15-minute slot, so the time range bounds the rows on the driver.
        """
        totals = (
            minute_counts.groupBy(time_to_slot(TIME).alias("slot"))
            .sum(PICKUPS)
            .toArrow()
            .sort_by("slot")
        )
        slots, counts = (column.to_numpy() for column in totals.columns)
        start = state.get("frontier") or _find_start_slot(slots, counts)
        prior_totals = state.get("trips", 0), state.get("filled_slots", 0)
        slots, counts = slots[slots >= start], counts[slots >= start]
        confirmed = _find_last_confirmed_slot(slots, counts, start, *prior_totals)
        if not confirmed:
            return range(0), state

        slot, surplus_trips = confirmed
        slot_minutes = (
            minute_counts.filter(time_to_slot(TIME) == slot)
            .groupBy(time_to_slot(TIME, 1))
            .sum(PICKUPS)
        )
        minute, count = np.array(sorted(slot_minutes.collect())).T
        confirmed_minute = minute.take(
            count.cumsum().searchsorted(surplus_trips, "right"), mode="clip"
        )
        end = int(confirmed_minute - self.grace_minutes) // QUARTER_HOUR
        if end <= start:
            return range(0), state
        closed_counts = counts[slots < end]
        totals = prior_totals[0] + int(closed_counts.sum()), prior_totals[1] + len(
            closed_counts
        )
        return range(start, end), {
            "frontier": end,
            "trips": totals[0],
            "filled_slots": totals[1],
        }

    def _zeros(self, slots: range) -> DataFrame:
        regions = F.lit(sorted(self.regions.centres)).cast("array<bigint>")
        return self.spark.range(slots.start, slots.stop).select(
            F.explode(regions).alias(REGION),
            slot_to_time("id").alias(TIME),
            F.lit(0).alias(PICKUPS),
        )


class ArrivalTimeBucketJob(EventTimeBucketJob):
    """Closes buckets by the ``arrived_at`` timestamp that the receiver adds to each trip.

    The receiver's clock is trusted, so meter clocks do not affect the frontier. A bucket closes one
    grace period after it ends; trips arriving from then on are late, even within the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        regions: Regions,
        grace: timedelta = ARRIVAL_GRACE_PERIOD,
    ):
        super().__init__(spark, folder, regions, grace)

    def prepare(self, trips: DataFrame) -> DataFrame:
        pickups = valid_trips(trips).select(ARRIVED_AT, TIME, LONGITUDE, LATITUDE)
        return with_region(pickups, self.regions).drop("squared_distance")

    def _frontier_met(self, state: dict) -> Column:
        arrival_frontier = F.floor(
            (time_to_slot(ARRIVED_AT, 1) - self.grace_minutes) / QUARTER_HOUR
        )
        return F.greatest(arrival_frontier, super()._frontier_met(state))

    def _advance(
        self, trips: DataFrame, minute_counts: DataFrame, state: dict
    ) -> tuple[range, dict]:
        frontier = self._frontier_met(state)
        start, end = trips.agg(F.min(frontier), F.max(frontier)).first()
        if end is None:
            return range(0), state
        return range(state.get("frontier", start), end), {"frontier": end}


def stream_buckets_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bucket of the trip feed with its late-trip count, closing by arrival time."""
    job = ArrivalTimeBucketJob(
        spark,
        create_scratch_folder(spark, "stream"),
        load_saved_regions(spark, data_dir),
    )
    job.run_available(stream_table(spark, data_dir, "trip_feed"))
    is_closed = time_to_slot(TIME) < job.open.note().get("frontier", 0)
    return job.reconcile().withColumn("is_closed", is_closed).drop("batch_no")


def _sum_pickups_by_bucket(
    counts: DataFrame, bucket_minutes: int = QUARTER_HOUR
) -> DataFrame:
    buckets = counts.withColumn(TIME, floor_time(TIME, bucket_minutes)).groupBy(
        REGION, TIME
    )
    return buckets.agg(F.sum(PICKUPS).alias(PICKUPS))


def _find_start_slot(slots: np.ndarray, counts: np.ndarray) -> int:
    """Find a new stream's first slot by scanning back through confirmed slots from the median trip."""
    if not len(slots):
        return 0
    median_index = counts.cumsum().searchsorted(counts.sum() / 2)
    baseline_counts = counts[median_index : median_index + CONFIRMATION_WINDOW_SLOTS]
    reversed_series = -slots[median_index::-1], counts[median_index::-1]
    confirmed = _find_last_confirmed_slot(
        *reversed_series,
        -slots[median_index],
        baseline_counts.sum(),
        len(baseline_counts),
    )
    earliest = -confirmed[0] if confirmed else slots[median_index]
    return int(slots[slots.searchsorted(earliest - _SLOTS_PER_DAY)])


def _find_last_confirmed_slot(
    slots: np.ndarray,
    counts: np.ndarray,
    last_confirmed: int,
    prior_trips: int,
    filled_slots: int,
) -> tuple[int, float] | None:
    """Scan forward and return the last confirmed slot and its surplus over the threshold, or None.

    ``prior_trips`` and ``filled_slots`` seed the average trips per non-empty slot. Longer gaps
    require more confirming trips, counted over a wider window.
    """
    prefix_sums = np.append(0, counts.cumsum())
    result = None
    for index, slot in enumerate(slots.tolist()):
        gap = slot - last_confirmed
        avg_trips = (prior_trips + prefix_sums[index]) / max(filled_slots + index, 1)
        threshold = max(
            MIN_CONFIRMING_TRIPS,
            CONFIRMING_TRIP_RATIO * avg_trips * (1 + gap // _SLOTS_PER_DAY),
        )
        confirming_trips = (
            prefix_sums[
                slots.searchsorted(slot + max(CONFIRMATION_WINDOW_SLOTS, gap // 8))
            ]
            - prefix_sums[index]
        )
        if confirming_trips >= threshold:
            last_confirmed = slot
            result = (slot, confirming_trips - threshold)
    return result
