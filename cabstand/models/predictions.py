"""Predict fares, durations and missing passenger counts.

Each model uses a time-based train/test split. The training columns are staged once, so that every training pass reads
only that narrow dataset.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, lit, log, when

from cabstand.functions.clock import pickup_hour, pickup_weekday, trip_date
from cabstand.functions.numbers import clamp
from cabstand.models.regression import (
    Evaluation,
    LinearModel,
    evaluate,
    fit_lines,
    fit_offsets,
)
from cabstand.operators.cleaning import is_missing, rename_trip_columns
from cabstand.operators.filters import (
    MAX_FARE,
    MAX_MINUTES,
    filter_valid_fare_trips,
    filter_valid_duration_trips,
)
from cabstand.schema import ROUTE_COLUMNS
from cabstand.workspace import staged

MAX_PASSENGERS = 9

_TIME_SLOT = "time_slot"
_MIN_PREDICTED_MINUTES = 1 / 60


def fare_model(trips: DataFrame, test_from: dt.date) -> Evaluation:
    """Predict fares for valid trips picked up on or after `test_from`.

    Meters charge by distance and duration, so the model is linear in both, plus a time-of-day offset. Robust regression
    limits the influence of flat and negotiated fares. The baseline is a linear regression on distance alone.
    """
    valid_trips = filter_valid_fare_trips(trips).withColumn(_TIME_SLOT, _time_slot())
    is_test = trip_date(trips) >= test_from
    specs = [
        LinearModel("fare_amount", ("trip_distance",)),
        LinearModel("fare_amount", ("trip_distance", "minutes")),
    ]
    with staged(
        valid_trips.where(~is_test).select(
            "fare_amount", "trip_distance", "minutes", _TIME_SLOT
        )
    ) as train_df:
        baseline, linear_model = fit_lines(train_df, specs)
        for _ in range(2):
            [linear_model] = fit_lines(train_df, [linear_model])
        model = fit_offsets(
            train_df, linear_model, [_TIME_SLOT], "minutes", prior_rows=50, reach=2
        )
    scored_df = model.predict(valid_trips.where(is_test), "id").select(
        "id",
        "fare_amount",
        clamp(col("prediction"), 0, MAX_FARE).alias("predicted_fare"),
        baseline.predict().alias("baseline"),
    )
    return evaluate(scored_df, "fare_amount", "predicted_fare")


def duration_model(raw: DataFrame, test_from: dt.date) -> Evaluation:
    """Predict duration in minutes from pickup-time features, for valid trips with `file_month` >= `test_from`.

    Traffic has a multiplicative effect on duration, so the model is fitted in log space: a quadratic in log distance,
    plus offsets for time of day and both zones. The baseline is a linear regression on distance alone.
    """
    log_miles = log(greatest("trip_distance", lit(0.05)))
    valid_trips = filter_valid_duration_trips(rename_trip_columns(raw)).withColumns(
        {
            "log_minutes": log(greatest("minutes", lit(_MIN_PREDICTED_MINUTES))),
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            _TIME_SLOT: _time_slot(),
        }
    )
    is_test = col("file_month") >= test_from
    factors = [_TIME_SLOT, *ROUTE_COLUMNS]
    specs = [
        LinearModel("minutes", ("trip_distance",)),
        LinearModel("log_minutes", ("log_miles", "log_miles_squared")),
    ]
    model_columns = [name for spec in specs for name in (spec.label, *spec.features)]
    with staged(
        valid_trips.where(~is_test).select(*model_columns, *factors)
    ) as train_df:
        baseline, log_model = fit_lines(train_df, specs)
        [log_model] = fit_lines(train_df, [log_model])
        model = fit_offsets(
            train_df, log_model, factors, "minutes", prior_rows=30, reach=4
        )
    scored_df = model.predict(valid_trips.where(is_test), "record_no").select(
        "record_no",
        col("minutes").alias("actual_minutes"),
        clamp(exp("prediction"), _MIN_PREDICTED_MINUTES, MAX_MINUTES).alias(
            "predicted_minutes"
        ),
        baseline.predict().alias("baseline"),
    )
    return evaluate(scored_df, "actual_minutes", "predicted_minutes")


def impute_passenger_count(raw: DataFrame, test_from: dt.date) -> Evaluation:
    """Predict passenger counts for all rows missing one, and for labelled rows with `file_month` >= `test_from`.

    Vehicle types vary by fleet, and groups are more common at night and on airport trips, so the model is the mean
    plus offsets for fleet, time of day and rate code. The baseline is the mean. Counts outside 0 to 9 are excluded.
    """
    is_count_missing = is_missing(raw, "passenger_count")
    trips = rename_trip_columns(raw).withColumn(_TIME_SLOT, _time_slot())
    is_labelled = col("passenger_count").between(0, MAX_PASSENGERS)
    is_test = col("file_month") >= test_from
    factors = ["fleet_code", _TIME_SLOT, "rate_code"]
    with staged(
        trips.where(is_labelled & ~is_test).select(
            "record_no", "passenger_count", *factors
        )
    ) as train_df:
        [baseline] = fit_lines(train_df, [LinearModel("passenger_count")])
        model = fit_offsets(train_df, baseline, factors, "record_no", prior_rows=30)
    scored_df = model.predict(
        trips.where(is_count_missing | (is_labelled & is_test)), "record_no"
    ).select(
        "record_no",
        when(is_labelled, col("passenger_count"))
        .cast("double")
        .alias("passenger_count"),
        clamp(col("prediction"), 0, MAX_PASSENGERS).alias("expected_passengers"),
        baseline.predict().alias("baseline"),
    )
    return evaluate(scored_df, "passenger_count", "expected_passengers", squared=True)


def _time_slot() -> Column:
    """Encode the pickup hour as 0-23 on weekdays and 24-47 on weekends."""
    return pickup_hour() + when(pickup_weekday() > 5, 24).otherwise(0)
