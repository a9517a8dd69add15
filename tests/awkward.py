"""A small synthetic test dataset in which nearly every row is an edge case."""

from decimal import Decimal

from tests.support import INF, NAN, make_amendment, day, moment, raw, stored

_TRIPS = [
    {"pickup": "2024-11-09 23:59:59.999999"},
    {"pickup": "2024-11-10 00:00:00", "miles": 0.0, "fare": 3.0, "total": 4.5},
    {
        "pickup": "2025-01-24 23:59:59.999999",
        "miles": 30.0,
        "fare": 150.0,
        "total": 160.0,
    },
    {
        "pickup": "2025-01-25 00:00:00",
        "miles": 30.01,
        "fare": 150.01,
        "total": 19.360000000000003,
    },
    {"pickup": "2024-12-31 23:55:00", "miles": 10.0, "fare": 60.0, "passengers": 0},
    {
        "pickup": "2024-12-30 10:00:00",
        "minutes": 60,
        "miles": 50.0,
        "fare": 300.0,
        "passengers": 112,
    },
    {
        "pickup": "2024-12-30 11:00:00",
        "minutes": 180,
        "miles": 5.0,
        "fare": 20.0,
        "passengers": -1,
    },
    {"pickup": "2024-12-30 11:30:00", "minutes": 3000, "miles": 1e-05, "fare": 0.01},
    {
        "pickup": "2024-12-30 11:30:00.000001",
        "minutes": 180.00001,
        "miles": 5e4,
        "fare": 5e4,
        "total": 5e4,
    },
    {"pickup": "2025-01-11 09:00:00", "minutes": 0},
    {"pickup": "2025-01-11 09:30:00", "minutes": -5, "miles": -1.0},
    {"pickup": "2025-01-11 10:00:00.000001"},
    # Nonexistent and ambiguous local times around New York's DST transitions.
    {"pickup": "2025-03-09 01:55:00", "minutes": 70},
    {"pickup": "2025-03-09 02:30:00"},
    {"pickup": "2024-11-03 01:30:00", "minutes": 45},
    # Outlier timestamps.
    {"pickup": "1969-12-31 23:59:59.5"},
    {"pickup": "2004-02-29 12:00:00"},
    {"pickup": "2032-06-14 12:00:00"},
    # Missing and non-finite values.
    {"pickup": None},
    {"pickup": None, "fare": -12.0, "total": -15.0},
    {"minutes": None},
    {"passengers": None},
    {"pickup": "2025-01-12 08:00", "miles": None, "fare": None, "total": None},
    {"pickup": "2025-01-27 08:00", "miles": NAN},
    {"pickup": "2025-01-27 08:00", "miles": NAN, "fare": -12.0, "total": -15.0},
    {"pickup": "2025-01-28 08:00", "fare": NAN, "total": NAN},
    {"pickup": "2025-02-03 08:00", "miles": INF, "fare": INF, "total": INF},
    {"pickup": "2025-02-11 08:00", "miles": -INF, "fare": -INF, "total": -INF},
    # Duplicates, signed zeros, and more refunds than charges.
    *[{}] * 4,
    {"miles": 0.0, "fare": 0.0},
    {"miles": -0.0, "fare": -0.0},
    {"miles": 0.0, "fare": 0.0, "total": -15.0},
    *[{"fare": -12.0, "total": -15.0}] * 7,
    *(
        {"pickup": "2025-01-13 17:00", "miles": 1.5, "fare": fare}
        for fare in (0.5, 9.0, 10.0, 11.0, 13.0, 140.0)
    ),
]

_STORED_TRIPS = [
    stored(70_000 * i - 100_000, **trip) for i, trip in enumerate(reversed(_TRIPS))
]

_ROUTES = [
    (1, 2),
    (1, 2),
    (1, 1),
    (2, 3),
    (1, 3),
    (3, 999),
    (999, 1),
    (None, 2),
    (1, 4),
    (2, None),
    (4, 1),
]
_RAW_TRIPS = [
    # Record numbers are sparse, partly negative, and interleaved across months.
    raw(
        (i - 9) ** 7,
        month=("2025-01", "2025-03", "2025-02", "2024-12", "2025-01")[i % 5],
        route=_ROUTES[i % len(_ROUTES)],
        fleet_code=(1, 2, None)[i % 3],
        tip_amount=(3.0, NAN, None, 2.5, INF, 3.01, 3.0)[i % 7],
        **trip,
    )
    for i, trip in enumerate(
        [*_TRIPS[2:], *_TRIPS[::3], {"passengers": 1.9}, {"passengers": -0.5}]
    )
] + [
    raw(5, passengers=INF, fare=None, file="nothing kept.parquet"),
    raw(6, passengers=NAN, miles=None, fare=INF, total=NAN, month="2025-04"),
]

_ARCHIVE_TRIPS = [
    (
        record_no,
        "old.parquet",
        total and Decimal(total),
        Decimal("8.60"),
        miles,
        passengers,
        moment(ts),
        moment(ts),
    )
    for record_no, total, miles, passengers, ts in [
        (1, "12.10", 1.1, 1, "2024-09-01 08:00"),
        (0, "-0.07", INF, 2, "2024-10-01 08:00"),
        (7, None, 1.0, 1, "2024-09-01 08:00"),
        (8, "1.00", NAN, 1, "2024-09-01 08:00"),
        (9, "1.00", 1.0, None, "2024-09-01 08:00"),
    ]
]

_TIMES = "2025-04-01 08:25:07,2025-04-01 08:31:54"
GOOD_LINES = [
    f"{_TIMES},1,1.1,8.6,12.4",
    ",,,,,",
    '"2025-03-09 02:30:00.5","2024-02-29 23:59:59.999999","-2147483648","1e-05","+8.","-.5E+1"',
    f"{_TIMES},+007,-0.0,0.{'3' * 400},19.360000000000003",
]
# Deliberately malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    "": "field_count",
    f"{_TIMES},1,1.1,8.6": "field_count",
    f"{_TIMES},1,1.1,8.6,12.4,": "field_count",
    f'{_TIMES},1,1.1,"12,50",12.4': "field_count",
    f"{_TIMES},1,1.1,8.6,12.4" * 500: "field_count",
    "pickup_datetime,dropoff_datetime,passenger_count,trip_distance,fare_amount,total_amount": "pickup_datetime",
    "2025-02-29 08:00:00,,1,1,1,1": "pickup_datetime",
    "2025-04-01,,1,1,1,1": "pickup_datetime",
    "2025-04-01T08:00:00,,1,1,1,1": "pickup_datetime",
    ",2025-04-01 24:00:00,1,1,1,1": "dropoff_datetime",
    ",2025-04-01 08:00:00.1234567,1,1,1,1": "dropoff_datetime",
    f"{_TIMES},1.0,x,1,1": "passenger_count",
    f"{_TIMES},2147483648,1,1,1": "passenger_count",
    f"{_TIMES},\N{FULLWIDTH DIGIT TWO},1,1,1": "passenger_count",
    f'{_TIMES},"",1,1,1': "passenger_count",
    f"{_TIMES},1, 1.1,1,1": "trip_distance",
    f"{_TIMES},1,0.32d,1,1": "trip_distance",
    f"{_TIMES},1,{'1' * 30_000}x,1,1": "trip_distance",
    f"{_TIMES},1,1,NaN,1": "fare_amount",
    f'{_TIMES},1,1,"8.6,1': "fare_amount",
    f"{_TIMES},1,1,1,1e999": "total_amount",
    f"{_TIMES},1,1,1,1\n": "total_amount",
}
_LINES = [
    (i * 50_000, file, text)
    for i, (file, text) in enumerate(
        [(file, text) for text in GOOD_LINES for file in ("a.csv", "A.csv", "b.csv")]
        + [(("A.csv", "c.csv")[j % 2], text) for j, text in enumerate(BAD_LINES)]
    )
]

_AMENDMENTS = [
    make_amendment(1, 40_000, "2025-02-09", pickup="2025-02-20 10:00"),
    make_amendment(2, 110_000, "2025-02-09", withdrawn=True),
    make_amendment(3, 180_000, "2025-02-01", withdrawn=True),
    make_amendment(4, 7, "2025-02-02", fare=1.0),
    *[make_amendment(5, 7, "2025-02-02", fare=None)] * 3,
    make_amendment(6, 8, "2025-02-02", withdrawn=True),
    make_amendment(7, 40_000, "2025-02-03", withdrawn=True),
    make_amendment(8, 110_000, "2025-02-03"),
    make_amendment(9, 180_000, "2025-02-04", pickup=None),
    *(
        make_amendment(row["id"], row["id"], "2025-02-05", withdrawn=True)
        for row in _STORED_TRIPS[28:32]
    ),
]

_REQUESTS = [
    (request_id, day(start), day(end), cap, None)
    for request_id, (start, end, cap) in enumerate(
        [
            (None, None, None),
            (None, None, None),
            ("2025-01-11", None, 50),
            (None, "2025-01-11", 5),
            ("2025-01-24", "2024-11-10", 30),
            ("2024-11-10", "2025-01-24", 10),
            ("2025-01-12", "2025-01-12", 30),
            ("2025-01-13", "2025-01-13", 30),
            ("2025-01-10", "2025-01-13", 0),
            ("2025-01-10", "2025-01-13", -1),
            ("2025-01-14", "2025-01-23", 30),
            ("2025-01-27", "2025-01-27", 30),
            ("2025-02-01", "2025-02-10", 30),
            ("0001-01-01", "9999-12-31", 2_000_000_000),
            ("1969-12-31", "2024-12-30", 50),
        ]
    )
]

_ZONES = [
    (1, "Quay", "North"),
    (2, "Quay", "north"),
    (3, None, None),
    (4, "O'Dale, Öst", "North"),
    (5, "Idle", ""),
]

EDGE_CASE_DATASETS = {
    "stored_trips": _STORED_TRIPS,
    "raw_trips": _RAW_TRIPS,
    "archive_trips": _ARCHIVE_TRIPS,
    "trip_csv_lines": _LINES,
    "trip_amendments": _AMENDMENTS,
    "filter_requests": _REQUESTS,
    "city_zones": _ZONES,
}
