"""Tests for column functions: rounding, sums, wall-clock arithmetic and CSV parsing."""

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from cabstand.functions import clock, numbers, totals
from cabstand.sources.csv_files import parse_lines
from tests.awkward import BAD_LINES, GOOD_LINES
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    day,
    make_dataframe,
    moment,
    stored,
    collect_tuples,
)


def apply_column_function(spark, function, inputs):
    df = make_dataframe(
        spark,
        "stored_trips",
        [stored(index, total=value) for index, value in enumerate(inputs)],
    )
    return df.select("id", function(col("total_amount")))


def test_round_numeric_ignores_float_error_and_rounds_half_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        1.0049999999999997: 1.01,
        1.00499999999999: 1.0,
        -0.125: -0.13,
        1e-300: 0.0,
        1234567890123456789.0: 1234567890123460000.0,
        None: None,
        INF: INF,
        -INF: -INF,
        NAN: NAN,
    }
    assert_same_rows(
        apply_column_function(spark, numbers.round_numeric, cases),
        list(enumerate(cases.values())),
        tolerance=0,
    )


def test_whole_cents_rounds_half_away_from_zero(spark):
    cases = {
        0.005: 1.0,
        -0.025: -3.0,
        0.0049: 0.0,
        19.36 - 19.360000000000003: 0.0,
        1.005: 101.0,
    }
    assert_same_rows(
        apply_column_function(spark, numbers.whole_cents, cases),
        list(enumerate(cases.values())),
    )


def test_round_up_to_preserves_exact_multiples_and_rounds_other_values_up(spark):
    cases = {15.0: 15, math.nextafter(15, 16): 20, 5e-324: 5}
    actual = apply_column_function(
        spark, lambda column: numbers.round_up_to(column, 5), cases
    )
    assert_same_rows(actual, list(enumerate(cases.values())))


def test_truncate_to_int_rounds_toward_zero(spark):
    cases = {
        1.9: 1,
        -0.5: 0,
        2147483647.5: 2147483647,
        -2147483648.5: -2147483648,
        None: None,
    }
    actual = apply_column_function(
        spark, lambda column: numbers.truncate_to_int(column, "count"), cases
    )
    assert_same_rows(actual, list(enumerate(cases.values())))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", [2147483648.0, -INF])
def test_truncate_to_int_raises_on_int32_overflow(spark, ansi, value):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(
        SparkRuntimeException, match="count does not fit a 32-bit integer"
    ):
        apply_column_function(
            session, lambda column: numbers.truncate_to_int(column, "count"), [value]
        ).collect()


def test_stable_sum_does_not_drift_or_depend_on_partitioning(spark):
    sums = [
        spark.range(3_000_000, numPartitions=n)
        .agg(totals.stable_sum(lit(0.1)))
        .first()[0]
        for n in (1, 7)
    ]
    assert sums == [300_000.0, 300_000.0]


def test_stable_sum_preserves_fractional_cents_and_large_values(spark):
    rng = random.Random(0)
    amounts = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 12) for _ in range(200)]
    total = apply_column_function(
        spark, lambda column: column.alias("amount"), amounts
    ).agg(totals.stable_sum(col("amount")))
    assert total.first()[0] == pytest.approx(math.fsum(amounts), rel=1e-13)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_wall_clock_functions_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    trip = make_dataframe(
        session, "stored_trips", [stored(1, "2025-03-09 02:30:00.25", minutes=60.5)]
    )
    date = clock.pickup_date()
    hour = clock.pickup_hour()
    actual = trip.select(
        date,
        hour,
        clock.pickup_weekday(),
        clock.hour_start(date, hour),
        clock.trip_minutes(),
    )
    assert collect_tuples(actual) == [
        (day("2025-03-09"), 2, 7, moment("2025-03-09 02:00"), 60.5)
    ]


def test_malformed_lines_get_expected_rejection_reason(spark):
    parsed = parse_lines(
        make_dataframe(
            spark,
            "trip_csv_lines",
            [(n, "f", text) for n, text in enumerate(BAD_LINES)],
        )
    )
    assert dict(collect_tuples(parsed.select("line_text", "reason"))) == BAD_LINES


def test_valid_lines_parse_to_exact_values(spark):
    parsed = parse_lines(
        make_dataframe(
            spark,
            "trip_csv_lines",
            [(n, "f", text) for n, text in enumerate(GOOD_LINES)],
        )
    )
    timestamps = moment("2025-04-01 08:25:07"), moment("2025-04-01 08:31:54")
    assert collect_tuples(
        parsed.where("reason IS NULL").orderBy("line_no").select(parsed.columns[2:8])
    ) == [
        (*timestamps, 1, 1.1, 8.6, 12.4),
        (None,) * 6,
        (
            moment("2025-03-09 02:30:00.5"),
            moment("2024-02-29 23:59:59.999999"),
            -(2**31),
            1e-05,
            8.0,
            -5.0,
        ),
        (*timestamps, 7, 0.0, 1 / 3, 19.360000000000003),
    ]
