"""A small test dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed lines and metric files.
"""

from datetime import timedelta

import numpy as np

from curbcast.functions.clock import EPOCH, first_slot_at_or_after
from curbcast.operators.series import DEMAND
from tests.support import (
    QUARTER_HOUR,
    parse_timestamp,
    make_count_rows,
    split,
    make_trip,
)

NAN = float("nan")
LARGE_REGION_ID = 5_000_000_001

# The first series block boundary after 1 March 2016.
BLOCK_START = EPOCH + QUARTER_HOUR * DEMAND.block_slots * (
    first_slot_at_or_after(parse_timestamp("2016-03-01")) // DEMAND.block_slots + 1
)


def _centres() -> list[tuple]:
    """Build region centres: regions 3 and 9 share one, and no trip is nearest to region 20."""
    shared_centre = (-73.98, 40.75)
    centres = {
        9: shared_centre,
        3: shared_centre,
        5: (-73.8, 40.65),
        7: (-73.7, 40.85),
        20: (0, 0),
    }
    return [(region, *centre, 0.05, 0.03) for region, centre in centres.items()]


def _trips(rng: np.random.Generator) -> list[dict]:
    boundary_values = {
        "pickup_latitude": [40.60, 40.85, 40.5999, 40.8501, 0.0, -0.0],
        "dropoff_latitude": [40.60, 40.85, 40.5999, 40.8501],
        "pickup_longitude": [-74.05, -73.70, -74.0501, -73.6999],
        "dropoff_longitude": [-74.05, -73.70, -74.0501, -73.6999],
        "fare_amount": [0.5, 81.0, 0.49, 81.01, -5.0, float("inf")],
        "trip_distance": [0.25, 24.43, 0.24, 24.44],
    }
    rows = [
        make_trip(**{name: x})
        for name, values in boundary_values.items()
        for x in [*values, None, NAN, NAN]
    ]
    times = [
        "2015-12-31 23:59:59.999999",
        "2016-02-29 23:45",
        "2016-03-13 02:15",
        "2017-01-02",
    ]
    rows += [
        make_trip(
            source_file="Trips_late.csv", tpep_pickup_datetime=parse_timestamp(time)
        )
        for time in times
    ]
    rows += [
        make_trip(tpep_pickup_datetime=None, store_and_fwd_flag=flag)
        for flag in ("Y", "y", "Y")
    ]
    rows.append(make_trip(source_file="überall leer.csv", fare_amount=None))
    for _ in range(300):
        rows.append(
            make_trip(
                source_file=f"trips_2016-0{rng.integers(1, 3)}.csv",
                tpep_pickup_datetime=parse_timestamp("2016-03-01")
                + timedelta(hours=rng.uniform(-6, 6)),
                pickup_longitude=rng.uniform(-74.0, -73.8),
                pickup_latitude=rng.uniform(40.62, 40.72),
            )
        )
    return rows


def _trip_lines() -> list[tuple]:
    header = (
        "remark,tpep_pickup_datetime,trip_distance,pickup_longitude,pickup_latitude,"
        "dropoff_longitude,dropoff_latitude,fare_amount"
    )

    def make_line(
        remark="", time="2016-03-13 02:30:00", distance="2", fare="10"
    ) -> str:
        return f"{remark},{time},{distance},-73.98,40.75,-73.97,40.76,{fare}"

    remarks = [
        '"a, b"',
        '"say ""hi"", then"',
        '""',
        "größe ✓",
        '"' + 'x,""' * 6_000 + '"',
        "a,b",
    ]
    times = [
        "",
        " 2016-02-29 00:00:00 ",
        '"2016-01-01 00:00:00"',
        "1582-10-10 00:00:00",
        "2015-02-29 00:00:00",
        "2016-01-01 24:00:00",
        "2016-01-01 00:00:60",
        "2016-1-1 00:00:00",
        "2016-01-01",
        "2016-01-01T00:00:00",
        "2016-01-01 00:00:00.5",
        "0000-00-00 00:00:00",
    ]
    numbers = [".5", "5.", "+1e1", "-2E-1", " 3 ", '" 4 "', '""', "  ", "1e999"]
    numbers += ["NaN", "Infinity", "1d", "0x10", "1e", ".", "1 0", '"1,5"', "٣", "\t3"]
    files = {
        "mixed.csv": [
            *(
                header,
                make_line(),
                make_line(),
                "",
                header,
                make_line() + ",",
                "1,2",
                make_line(time="x", fare="x"),
            ),
            *(make_line(remark=remark) for remark in remarks),
            *(make_line(time=time) for time in times),
            *(make_line(distance=number) for number in numbers),
        ],
        "reversed and quoted.csv": [
            ",".join(f'"{name}"' for name in reversed(header.split(","))),
            ",".join(reversed(make_line().split(","))),
        ],
        "no_fare.csv": [header.replace("fare_amount", "Fare_Amount"), make_line(), ""],
        "spaced_name.csv": [header.replace("fare_amount", " fare_amount"), make_line()],
        "header_only.csv": [header],
    }
    rows = [
        (name, *entry)
        for name, lines in files.items()
        for entry in enumerate(lines, start=1)
    ]
    return [
        *rows,
        ("excerpt.csv", 7, header),
        ("excerpt.csv", 9, make_line(remark="a\rb")),
    ]


def _events() -> list[tuple]:
    start = parse_timestamp("1969-12-31 22:59:59.5")
    event_types = ["click", "Click", "click ", "é", "é", "", None]
    times = [start + step * step * timedelta(minutes=2) for step in range(12)]
    rows = [(1, time, 1, event_type) for event_type in event_types for time in times]
    return [*rows, *rows[:5], (2, None, 1, "click"), (3, start, 1, "once")]


def _counts(rng: np.random.Generator) -> list[tuple]:
    def make_noisy_counts(length: int) -> list:
        counts = rng.poisson(20 + 15 * np.sin(np.arange(length) * 2 * np.pi / 96))
        counts[rng.random(length) < 0.03] = 0
        inner_counts = [
            None if rng.random() < 0.05 else count for count in counts[1:-1]
        ]
        return [counts[0], *inner_counts, counts[-1]]

    def get_time_before_block(num_slots: int) -> str:
        return str(BLOCK_START - num_slots * QUARTER_HOUR)

    surge = [5] * 7 + [6, 40, 400, 4_000, 40_000, 3]
    series = [
        (0, "2016-02-20", make_noisy_counts(2_300)),
        (1, "2016-02-29 22:30", [4, 8, 6, 10, 2, 12, 10, 4]),
        (2, "2016-02-29 12:00", [7] * 100),
        (3, "2016-02-29 23:45", [3]),
        (4, "2016-02-29 23:45", [0, 0, None, 0, 0, 0, 0, 0]),
        (5, "2016-03-13 01:00", [0, 0, 1, None, None, 9, 10, 0, None, 0, 0]),
        (6, "2015-12-31 22:00", make_noisy_counts(30)),
        (7, get_time_before_block(9), surge),
        (
            8,
            get_time_before_block(20),
            [*make_noisy_counts(15), *[None] * 10, *make_noisy_counts(15)],
        ),
        (9, "2016-02-28", [3] * 6 + [10**12] + [None] * 200 + [3, 4]),
        (10, get_time_before_block(3), [1, 2, 3]),
        # Mean 10 and standard deviation 2, so 16 is exactly at the spike threshold.
        (11, "2016-01-05", [13, 7, 11, 9, 10, 10, 16, 13, 7, 11, 9, 10, 10, 17]),
        (12, "2016-03-12 18:00", make_noisy_counts(9)),
        # Constant across a block boundary, where merging moments can cause floating-point error.
        *((30 + n, get_time_before_block(40 + n), [n + 1] * 150) for n in range(12)),
        (LARGE_REGION_ID, "2016-02-29 20:00", make_noisy_counts(40)),
        (LARGE_REGION_ID, "2017-03-01", make_noisy_counts(8)),
    ]
    return [
        row
        for region, start, counts in series
        for row in make_count_rows(region, start, counts)
    ]


def _forecasts(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (
            LARGE_REGION_ID,
            parse_timestamp("2017-03-01 01:00"),
            5.0,
            parse_timestamp("2016-01-01"),
        )
    ]
    for region in (0, 1, 2, 4, 99):
        for hour in rng.permutation(30)[:22]:
            ds = parse_timestamp("2016-02-29 10:00") + timedelta(hours=int(hour))
            for days in rng.permutation([-40, -1, 2])[: rng.integers(1, 4)]:
                yhat = None if rng.random() < 0.2 else rng.normal(30, 25)
                rows.append((region, ds, yhat, ds + timedelta(days=int(days))))
    return rows + rows[::7]


def _trip_feed() -> list[dict]:
    """Build trips arriving just before or exactly at bucket close, and trips with invalid timestamps."""
    times = [
        "2016-03-13 00:14:59",
        "2016-03-13 02:15",
        "2035-09-09",
        "2001-01-01",
        None,
    ]
    arrivals = [
        "2016-03-13 02:14:59",
        "2016-03-13 02:15",
        "2016-03-13 02:15",
        "2016-03-14",
    ]
    return [
        make_trip(
            tpep_pickup_datetime=time and parse_timestamp(time),
            arrived_at=parse_timestamp(arrival),
        )
        for time in times
        for arrival in arrivals
    ]


def _tuned_params() -> list[tuple]:
    param_strings = [
        "{'n_estimators': 20, 'learning_rate': 2e-1, 'max_depth': 4}",
        ' {"max_depth" :\n3 , "subsample": 0.5, "reg_lambda": 0} ',
        "{}",
        "{'max_depth': 0, 'gamma': 1, 'max_depth': 2}",
        *(
            "{'max_depth': None}",
            "{'max_depth': null}",
            "{'max_depth': '3'}",
            "{'gamma': true}",
        ),
        *("{'max_depth': 2.5}", "{'max_depth': -1}", "{'n_estimators': 99999999999}"),
        *("{'Max_depth': 3}", "{'depth': 3}", "{'max_depth': 3", "{'max_depth': 3} x"),
        *("{'max_depth': 3,}", "{'gamma': .5}", "{'gamma': NaN}", "[]", "3", "", None),
        *(
            "{'max_depth': null, 'max_depth': 4}",
            "{'max_\\u0064epth': 5}",
            "{'max_depth': 4.0}",
        ),
        *(
            "{'subsample': 0}",
            "{'subsample': 1.5}",
            "{'gamma': -1}",
            "{'gamma': 1e999}",
        ),
    ]
    rows = [(10 + region, region, text) for region, text in enumerate(param_strings)]
    return [(100, 4, "{}"), (101, 0, None), (1, None, "{}"), *rows]


def _seasonal_models() -> list[tuple]:
    terms = [
        (1.0, 1, 30.0, -4.0),
        (1.0, 3, 2.0, 1.0),
        (7.0, 2, 5.0, 3.0),
        (24.0, 10, 1.0, 2.0),
    ]
    full_model = (
        parse_timestamp("2016-02-25 06:20"),
        70.0,
        0.4,
        [(-1.0, 0.3), (6.5, -0.9)],
        terms,
    )
    constant_model = (parse_timestamp("2016-01-01"), -3.0, 0.0, [], [])
    return [
        (region, *full_model)
        for region in (0, 2, 3, 5, 7, 8, 9, 12, 77, LARGE_REGION_ID)
    ] + [(1, *constant_model)]


def _model_files() -> list[tuple]:
    def make_pair(region) -> list[str]:
        return [f"seasonal_region_{region}.bin", f"trees_region_{region}.bin"]

    invalid_names = ["TREES_REGION_2.BIN"]
    invalid_names += [
        f"trees_region_2{suffix}" for suffix in (".bin.tmp", ".bin\n", "xbin")
    ]
    files_by_training_id = {
        -4: ["scaler.bin", "clusterer.bin", *make_pair(0), *make_pair(1)],
        3: [
            "scaler.bin",
            "Clusterer.bin",
            *make_pair(1),
            "seasonal_region_2.bin",
            *invalid_names,
        ],
        9_000: [
            *make_pair(1),
            *make_pair("01"),
            *make_pair("9" * 18),
            *make_pair("9" * 19),
            *make_pair("٣"),
            *make_pair(""),
        ],
        2**40: ["scaler.bin", "clusterer.bin", *make_pair(1), "trees_region_2.bin"],
    }
    return [
        (training_id, name, None if n % 3 else 100 + n, parse_timestamp("2016-04-01"))
        for training_id, names in files_by_training_id.items()
        for n, name in enumerate(names)
    ]


def _model_versions() -> list[tuple]:
    versions = [
        ("trees_region_1", 2, "good", "READY"),
        ("trees_region_1", 9, "tied", "READY"),
        ("trees_region_1", 10, "failed", "READY"),
        ("trees_region_1", 20_000, "good", "READY"),
        ("trees_region_1", 20_001, "good", "FAILED_REGISTRATION"),
        ("seasonal_region_1", 1, "deleted", "READY"),
        ("seasonal_region_1", 2, None, "READY"),
        ("seasonal_region_0", 1, "good", "ready"),
        ("trees_region_00", 1, "unknown", "READY"),
        ("trees_region_" + "9" * 19, 1, "broken", "READY"),
        ("Trees_region_2", 1, "tied", "READY"),
    ]
    return [
        (name, version, run_id, None, status, 0)
        for name, version, run_id, status in versions
    ]


def _tracking_runs() -> list[tuple]:
    unordered_metrics = "5 0.5 10\n9 0.1 9\n05 .50 10\n\n4 0.9 10\n1 0.0 0\n1 -0.0 0"
    malformed_metrics = "1  0.5 0\n1 0.5\n1 0.5 0 \n1 0.5 0\r\n1.0 0.5 0\n1 1e999 0\n "
    runs = [
        ("good", "FINISHED", "active", unordered_metrics),
        ("tied", "FINISHED", "active", "1 0.7 -1\n1 8e-1 -1\n2 nan 3\n2 nan 3\n"),
        ("broken", "FINISHED", "active", malformed_metrics),
        ("failed", "FAILED", "active", "1 0.01 0\n"),
        ("deleted", "FINISHED", "deleted", "1 0.01 0\n"),
        ("blank", "RUNNING", "active", ""),
        ("absent", "KILLED", "active", None),
    ]
    run_metadata = [(None, None), (1, " Hybrid")]
    return [
        (run_id, None, *run_metadata[n % 2], status, stage, 0, None, text)
        for n, (run_id, status, stage, text) in enumerate(runs)
    ]
