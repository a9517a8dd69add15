"""Data quality checks to run on raw deliveries before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnan,
    lit,
    month,
    nanvl,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from cabstand.functions.clock import pickup_month
from cabstand.functions.numbers import (
    finite_or_null,
    is_finite,
    whole_cents,
    zero_if_null,
)
from cabstand.operators.quantiles import rank_values
from cabstand.schema import MEASURES, RAW_COLUMNS, RAW_COLUMN_MAPPING
from cabstand.workspace import materialize

NUMERIC_COLUMNS = ("passenger_count", *MEASURES)

# The charges that should sum to a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra_amount",
    "tax_amount",
    "tip_amount",
    "tolls_amount",
    "surcharge_amount",
)


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Profile each loaded column per delivery month: null, NaN, exact distinct, zero and negative counts, min and max.

    Pre-aggregating by value yields every statistic in one scan and reduces a skewed value to one row per task.
    """
    cells = raw.select(
        "file_month", *(_number_or_time(name).alias(name) for name in RAW_COLUMNS)
    )
    unpivoted = cells.unpivot("file_month", RAW_COLUMNS, "column_name", "cell").select(
        "file_month", "column_name", "cell.*"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    number = nanvl("number", lit(None))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("file_month", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(col("number").isNull() & col("time").isNull()).alias(
            "null_count"
        ),
        count_rows_where(isnan("number")).alias("nan_count"),
        (count(number) + count("time")).alias("distinct_count"),
        count_rows_where(number == 0).alias("zero_count"),
        count_rows_where(number < 0).alias("negative_count"),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def out_of_month_pickups(raw: DataFrame) -> DataFrame:
    """Count trips outside their file's month, per file and pickup month. `months_late` is negative for future pickups."""
    pickup_column = RAW_COLUMN_MAPPING["pickup_datetime"]
    file_month = trunc("file_month", "month")
    return (
        raw.withColumn("pickup_month", pickup_month(pickup_column))
        .where(col("pickup_month") != file_month)
        .groupBy("source_file", "file_month", "pickup_month")
        .agg(
            (_month_number("file_month") - _month_number("pickup_month")).alias(
                "months_late"
            ),
            count("*").alias("trip_count"),
            F.min(pickup_column).alias("first_pickup"),
            F.max(pickup_column).alias("last_pickup"),
        )
    )


def total_reconciliation(raw: DataFrame) -> DataFrame:
    """Report how often and by how much totals differ from the sum of their finite charges, per delivery month and fleet."""
    expected_total = sum(
        zero_if_null(finite_or_null(col(name))) for name in CHARGE_COLUMNS
    )
    return (
        raw.where(is_finite(col("total_amount")))
        .withColumn("cents", whole_cents(col("total_amount") - expected_total))
        .groupBy("file_month", "fleet_code")
        .agg(
            count("*").alias("checked_trips"),
            count_if(col("cents") > 0).alias("over_trips"),
            count_if(col("cents") < 0).alias("under_trips"),
            (F.sum("cents") / 100).alias("net_difference"),
        )
    )


def distribution_drift(trips: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the stored trips, per delivery month and numeric column.

    Only finite values are compared. The two empirical CDFs differ most at or just below one of the delivery's values,
    so the stored values are ranked once for all months and evaluated only at those points.
    """
    baseline = trips.select(
        lit(None).cast("date").alias("file_month"), *NUMERIC_COLUMNS
    )
    unpivoted = baseline.unionByName(
        raw.select("file_month", *NUMERIC_COLUMNS)
    ).unpivot("file_month", NUMERIC_COLUMNS, "column_name", "value")
    # Keep null and non-finite values as zeros with no weight, so a month without valid values still gets an output row.
    finite_value = finite_or_null(col("value"))
    counts = unpivoted.groupBy(
        "file_month", "column_name", zero_if_null(finite_value).alias("value")
    )
    counts = materialize(counts.agg(count(finite_value).alias("own_rows")))

    is_baseline = col("file_month").isNull()
    points = counts.withColumn("rows", when(is_baseline, col("own_rows")).otherwise(0))
    sort_offsets = explode(when(is_baseline, lit([0])).otherwise(lit([-1, 1])))
    eval_points = points.withColumn("side", sort_offsets).withColumn(
        "place", struct("value", "side")
    )
    baseline_cdf = (
        rank_values(eval_points, ["column_name"], order="place")
        .where(~is_baseline)
        .select(
            "file_month",
            "column_name",
            "value",
            "place",
            when(col("side") > 0, col("own_rows")).otherwise(0).alias("rows"),
            col("rows_in_all").alias("old_count"),
            try_divide("rows_so_far", "rows_in_all").alias("old_share"),
        )
    )
    paired_cdfs = rank_values(
        materialize(baseline_cdf), ["file_month", "column_name"], order="place"
    )
    return paired_cdfs.groupBy("file_month", "column_name").agg(
        F.max("old_count").alias("old_count"),
        F.max("rows_in_all").alias("new_count"),
        F.max(F.abs(col("old_share") - try_divide("rows_so_far", "rows_in_all"))).alias(
            "max_gap"
        ),
    )


def _number_or_time(name: str) -> Column:
    number, time = (
        (lit(None), col(name))
        if name in RAW_COLUMN_MAPPING.values()
        else (col(name), lit(None))
    )
    return struct(
        number.cast("double").alias("number"), time.cast("timestamp_ntz").alias("time")
    )


def _month_number(date_column: str) -> Column:
    return year(date_column) * 12 + month(date_column)
