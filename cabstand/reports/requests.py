"""Process a batch of report requests with a single scan of the trips table.

A request has a `request_id` and the four `TripFilter` fields, where null means the default. Trips are pre-aggregated
by day, results are computed once per distinct filter from those aggregates, and the results are joined back to the
requests. The trips table is never joined directly to the requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from cabstand.functions import totals
from cabstand.functions.bins import Bins, bin_range
from cabstand.functions.clock import pickup_date, pickup_hour, trip_date
from cabstand.functions.numbers import is_finite
from cabstand.operators.date_ranges import (
    RANGE_KEYS,
    explode_enclosing_periods,
    summarise_ranges,
    explode_covering_periods,
    with_range_key,
)
from cabstand.operators.filters import MAX_DISTANCE, filter_pickup_dates
from cabstand.operators.ordering import top_n_per_group
from cabstand.operators.quantiles import rank_values
from cabstand.operators.sketches import group_by_salted_key
from cabstand.operators.skew import Lookup, lookup_join, get_shuffle_partitions
from cabstand.reports.panels import HISTOGRAM_BINS, PREVIEW_ROWS
from cabstand.reports.trends import daily_partial_aggregates
from cabstand.schema import TRIP_COLUMNS
from cabstand.sources.tables import save_table
from cabstand.workspace import materialize

# Keeps each daily fare sketch under 50 KB, with a rank error of about 0.15%.
FARE_SKETCH_SIZE = 2048

_FILTER_COLUMNS = (*RANGE_KEYS, "max_distance")


def request_kpis(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the four headline metrics for each request, and whether any trips match it."""
    requests = with_range_key(requests)
    range_aggregates = summarise_ranges(
        daily_partial_aggregates(trips), requests, _merge_partial_aggregates
    )
    results = _join_results_to_requests(
        requests,
        range_aggregates.select(*RANGE_KEYS, *totals.headline_metrics()),
        RANGE_KEYS,
        "left",
    )
    kpi_columns = results.columns[1:]
    return results.select(
        "request_id",
        col("total_trips").isNotNull().alias("has_data"),
        *map(_zero_if_null, kpi_columns),
    )


def report_date_coverage(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the table's date bounds, the selected date range and its trip date coverage for each request.

    `days_with_trips` counts the selected dates that have trips. `date_before` and `date_after` are the nearest trip
    dates outside the range. Trip dates and range endpoints are unioned into one calendar and windowed in one partition.
    """
    trip_dates = materialize(
        trips.select(trip_date(trips).alias("day")).dropna().distinct()
    )
    bounds = trip_dates.agg(
        F.min("day").cast("string"), F.max("day").cast("string")
    ).first()
    min_date, max_date = (lit(bound).cast("date") for bound in bounds)
    is_unbounded = col("start_date").isNull() | col("end_date").isNull()
    selected_ranges = requests.select(
        "request_id",
        min_date.alias("min_date"),
        max_date.alias("max_date"),
        when(is_unbounded, min_date)
        .otherwise(col("start_date"))
        .alias("selected_start"),
        when(is_unbounded, max_date).otherwise(col("end_date")).alias("selected_end"),
    )
    endpoints = selected_ranges.select(
        explode(array("selected_start", "selected_end")).alias("day")
    )
    calendar = trip_dates.withColumn("trip_day", col("day")).unionByName(
        endpoints, allowMissingColumns=True
    )
    calendar = calendar.groupBy("day").agg(F.max("trip_day").alias("trip_day"))
    preceding_window, following_window = (
        Window.orderBy(sort_order("day")).rowsBetween(Window.unboundedPreceding, -1)
        for sort_order in (asc, desc)
    )
    coverage_lookup = Lookup.of(
        calendar.select(
            "day",
            count("trip_day").over(preceding_window).alias("days_before"),
            F.max("trip_day").over(preceding_window).alias("date_before"),
            count("trip_day").over(Window.orderBy("day")).alias("days_through"),
            F.min("trip_day").over(following_window).alias("date_after"),
        )
    )
    results = selected_ranges
    columns_by_endpoint = {
        "selected_start": ["days_before", "date_before"],
        "selected_end": ["days_through", "date_after"],
    }
    for endpoint, columns in columns_by_endpoint.items():
        endpoint_lookup = coverage_lookup.select(col("day").alias(endpoint), *columns)
        results = endpoint_lookup.attach(
            results, [endpoint], spread_by="request_id", how="left"
        )
    days_with_trips = greatest(col("days_through") - col("days_before"), lit(0)).alias(
        "days_with_trips"
    )
    return results.select(
        *selected_ranges.columns, days_with_trips, "date_before", "date_after"
    )


def request_chart_counts(trips: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's 'hour', 'day' and 'passengers' charts as rows of `panel`, `item` and `trip_count`."""
    cube = (
        filter_pickup_dates(trips)
        .groupBy(
            pickup_date().alias("trip_date"),
            pickup_hour().alias("hour"),
            "passenger_count",
        )
        .agg(count("*").alias("trip_count"))
    )
    panel_columns = {
        "hour": "hour",
        "day": "trip_date",
        "passengers": "passenger_count",
    }
    labelled_cube = cube.withColumns(
        {panel: col(name).cast("string") for panel, name in panel_columns.items()}
    )
    chart_counts = labelled_cube.unpivot(
        ["trip_date", "trip_count"], list(panel_columns), "panel", "item"
    ).where(col("item").isNotNull())
    requests = with_range_key(requests)
    return _join_results_to_requests(
        requests,
        summarise_ranges(
            _merge_chart_counts(chart_counts, ["trip_date"]),
            requests,
            _merge_chart_counts,
        ),
        RANGE_KEYS,
    )


def request_previews(
    trips: DataFrame, requests: DataFrame, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each request's first `rows` trips in load order. Only each day's first `rows` trips can qualify."""

    def take_first_trips(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        return top_n_per_group(candidates, keys, ["id"], rows).drop("rank")

    dated_trips = filter_pickup_dates(trips).select(
        pickup_date().alias("trip_date"), *TRIP_COLUMNS
    )
    requests = with_range_key(requests)
    return _join_results_to_requests(
        requests,
        summarise_ranges(
            take_first_trips(dated_trips, ["trip_date"]), requests, take_first_trips
        ),
        RANGE_KEYS,
    )


def request_distance_histograms(
    trips: DataFrame, requests: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a distance histogram for each request with matching trips, over that request's own distance range.

    Bin edges depend on the filter, so bin counts cannot be precomputed. Instead, each period's distances are ranked
    once, and bin counts are the differences between the cumulative counts at consecutive edges.
    """
    requests = with_range_key(requests).fillna(MAX_DISTANCE, ["max_distance"])
    filter_periods = materialize(
        explode_covering_periods(requests.select(*_FILTER_COLUMNS).distinct())
    )

    distance = col("trip_distance")
    valid_distance = when((distance >= 0) & is_finite(distance), distance)
    daily_counts = (
        filter_pickup_dates(trips)
        .groupBy(pickup_date().alias("trip_date"), valid_distance.alias("value"))
        .count()
    )
    required_periods = filter_periods.select("period").distinct()
    matched_counts = lookup_join(
        explode_enclosing_periods(daily_counts),
        required_periods,
        ["period"],
        spread_by="value",
        how="left_semi",
    )
    value_counts = materialize(
        matched_counts.groupBy("period", "value").agg(F.sum("count").alias("rows"))
    )

    filter_bin_ranges = materialize(
        filter_periods.join(
            _distance_bin_ranges(value_counts, filter_periods), list(_FILTER_COLUMNS)
        )
    )
    period_bin_ranges = filter_bin_ranges.select("period", "span").distinct()
    edge_ranks = _count_below_bin_edges(
        value_counts.where(col("value").isNotNull()), period_bin_ranges, bins
    )
    bin_spec = Bins(col("span"), bins)
    edge = col("edge")
    next_rank = lead("rank").over(Window.partitionBy("period", "span").orderBy("edge"))
    period_bins = edge_ranks.select(
        "period",
        "span",
        edge.alias("bin"),
        (next_rank - col("rank")).alias("trip_count"),
    )
    histograms = (
        Lookup(materialize(period_bins.where(col("bin") < bins)), "merge")
        .attach(filter_bin_ranges, ["period", "span"], spread_by="first_leaf")
        .groupBy(*_FILTER_COLUMNS, "span", "bin")
        .agg(F.sum("trip_count").alias("trip_count"))
    )
    edges = [
        bin_spec.start(col("bin")).alias("bin_start"),
        bin_spec.end(col("bin")).alias("bin_end"),
    ]
    return _join_results_to_requests(
        requests,
        histograms.select(*_FILTER_COLUMNS, "bin", *edges, "trip_count"),
        _FILTER_COLUMNS,
    )


def write_daily_fare_sketches(trips: DataFrame, table_path: str) -> DataFrame:
    """Overwrite `table_path` with one quantile sketch of finite fares per pickup date and return the saved table."""
    valid_trips = filter_pickup_dates(trips).where(is_finite(col("fare_amount")))
    partial_sketches = group_by_salted_key(
        valid_trips, pickup_date().alias("trip_date")
    ).agg(
        count("*").alias("fare_count"),
        kll_sketch_agg_double("fare_amount", FARE_SKETCH_SIZE).alias("sketch"),
    )
    return save_table(_merge_sketches(partial_sketches, ["trip_date"]), table_path)


def request_fare_quantiles(daily_sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's exact fare count and estimated median and 95th-percentile fare from the daily sketches."""
    requests = with_range_key(requests)
    estimates = summarise_ranges(daily_sketches, requests, _merge_sketches).select(
        *RANGE_KEYS,
        "fare_count",
        kll_sketch_get_quantile_double("sketch", lit(0.5)).alias("median_fare"),
        kll_sketch_get_quantile_double("sketch", lit(0.95)).alias("p95_fare"),
    )
    return _join_results_to_requests(requests, estimates, RANGE_KEYS, "left").fillna(
        0, ["fare_count"]
    )


def _join_results_to_requests(
    requests: DataFrame, results: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-filter results to the requests, repartitioning first because each request may fan out to many rows."""
    repartitioned_requests = requests.select("request_id", *keys).repartition(
        get_shuffle_partitions(requests), "request_id"
    )
    return lookup_join(
        repartitioned_requests, results, keys, spread_by="request_id", how=how
    ).drop(*keys)


def _distance_bin_ranges(
    value_counts: DataFrame, filter_periods: DataFrame
) -> DataFrame:
    """Return each filter's `bin_range` and `longest` distance (or -1). Caps are integers, so per-mile bounds suffice."""
    mile_bounds = value_counts.groupBy("period", ceil("value").alias("mile")).agg(
        F.min("value").alias("shortest"), F.max("value").alias("longest")
    )
    is_within_cap = col("mile") <= col("max_distance")
    shortest = F.min(when(is_within_cap, col("shortest")))
    longest = F.max(when(is_within_cap, col("longest")))
    value_range = bin_range(shortest, longest).withField(
        "longest", coalesce(longest, lit(-1.0))
    )
    return (
        lookup_join(filter_periods, mile_bounds, ["period"], spread_by="first_leaf")
        .groupBy(*_FILTER_COLUMNS)
        .agg(value_range.alias("span"))
    )


def _count_below_bin_edges(
    value_counts: DataFrame, period_bin_ranges: DataFrame, bins: int
) -> DataFrame:
    """Count the distances within the cap that fall below each bin edge, per period and bin range."""
    edge = col("edge")
    longest = col("span.longest")
    bin_start = Bins(col("span"), bins).start(edge)
    is_past_max = (edge == bins) | (bin_start > longest)
    edge_rows = period_bin_ranges.withColumn(
        "edge", explode(sequence(lit(0), lit(bins)))
    )
    edge_rows = edge_rows.withColumns(
        {"value": when(is_past_max, longest).otherwise(bin_start), "rows": lit(0)}
    )
    # Edges sort before equal distances, except edges clamped to the longest distance, which sort after to include it.
    tiebreaker = when(edge.isNull(), 0).when(is_past_max, 1).otherwise(-1)
    values_and_edges = value_counts.unionByName(
        edge_rows, allowMissingColumns=True
    ).withColumn("place", struct("value", tiebreaker))
    ranked = rank_values(values_and_edges, ["period"], order="place")
    return ranked.where(edge.isNotNull()).select(
        "period", "span", "edge", col("rows_so_far").alias("rank")
    )


def _merge_partial_aggregates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*totals.merge_partial_aggregates())


def _merge_chart_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys, "panel", "item").agg(
        F.sum("trip_count").alias("trip_count")
    )


def _merge_sketches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("fare_count").alias("fare_count"),
        kll_merge_agg_double("sketch", FARE_SKETCH_SIZE).alias("sketch"),
    )


def _zero_if_null(name: str) -> Column:
    """Replace nulls with zero. Unlike `fillna`, this preserves NaN."""
    return coalesce(name, lit(0)).alias(name)
