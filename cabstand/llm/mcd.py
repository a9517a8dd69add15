"""Minimum-covariance-determinant estimates of many groups at once, in built-in expressions.

The estimate is the mean and covariance of the most concentrated part of a group. It is found by concentration steps
(Rousseeuw and Van Driessen, 1999): take the points nearest to the estimate, estimate again from them, and repeat while
the determinant falls. Each group starts once from its medians and once from its plain covariance, and keeps the better.

No group is sorted or collected. A step sums the points in thin shells of equal Mahalanobis distance, which needs only
partial aggregates, and then takes whole shells from the inside out and a fraction of the last.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, least, lit, log2

from cabstand.operators.ordering import top_n_per_group
from cabstand.operators.skew import Lookup

_SHELLS_PER_DOUBLING = 16
_INNERMOST_SHELL = 1e-3
_LOG_DETERMINANT_TOLERANCE = 0.01
_QUANTILE_STEPS_PER_FLOOR = 16
_NORMAL_IQR = 1.349


def fit_mcd(points: DataFrame, floors: Sequence[float], support: float) -> Lookup:
    """One estimate per `group` of the materialized `points`, whose finite coordinates are `x0`, `x1` and so on.

    `support` is the share of a group that the estimate rests on. The square of each coordinate's floor is added to its
    variance, so a coordinate on which most points agree cannot make the covariance singular. An estimate is the centre
    `m0`, `m1`, ..., the covariance's lower Cholesky factor `l0_0`, `l1_0`, ..., and its `log_determinant`.
    """
    size = len(floors)
    fits = Lookup.of(_initial_estimates(points, floors))
    settled = []
    while True:
        moving = fits.where(~col("settled"))
        near = with_mahalanobis_distance(
            moving.attach(points, ["group"], spread_by="x0"), size
        )
        fits = Lookup.of(_concentration_step(near, floors, support))
        settled.append(fits.rows.where("settled"))
        if not fits.rows.where("not settled").count():
            best = top_n_per_group(
                reduce(DataFrame.union, settled),
                ["group"],
                ["log_determinant", "start"],
                1,
            )
            return Lookup.of(best.drop("start", "settled", "rank"))


def with_mahalanobis_distance(points: DataFrame, size: int) -> DataFrame:
    """Add the Mahalanobis `distance` to points of `size` coordinates that have been joined to their estimates."""
    whitened = []
    for row in range(size):
        explained = "".join(f" - l{row}_{column} * z{column}" for column in range(row))
        whitened.append(f"(x{row} - m{row}{explained}) / l{row}_{row} AS z{row}")
    squares = " + ".join(f"z{row} * z{row}" for row in range(size))
    return points.selectExpr("*", *whitened, f"sqrt({squares}) AS distance").select(
        *points.columns, "distance"
    )


def consistency_factor(size: int, support: float) -> float:
    """How much greater the covariance of a normal distribution is than that of its innermost share `support`."""
    low, high = 0.0, 10.0 * (size + 10)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square_cdf(middle, size) < support else (low, middle)
        )
    return support / _chi_square_cdf(high, size + 2)


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(row, column) for row in range(size) for column in range(row + 1)]


def _initial_estimates(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Two estimates per group: its medians and quartile ranges, and one so wide that all points share a shell.

    The quantiles are exact for coordinates rounded to a fraction of their floors, which bounds the values to count.
    """
    quartiles, factor = [], []
    for row, floor in enumerate(floors):
        step = floor / _QUANTILE_STEPS_PER_FLOOR
        quartiles.append(
            expr(
                f"percentile(rint(x{row} / {step}D) * {step}D, array(0.25, 0.5, 0.75)) AS q{row}"
            )
        )
        scale = f"hypot((q{row}[2] - q{row}[0]) / {_NORMAL_IQR}D, {floor}D)"
        factor += [f"0D AS l{row}_{column}" for column in range(row)]
        factor.append(f"if(start = 0, {scale}, double('inf')) AS l{row}_{row}")
    starts = (
        points.groupBy("group")
        .agg(*quartiles)
        .withColumn("start", explode(lit([0, 1])))
    )
    centre = (f"q{row}[1] AS m{row}" for row in range(len(floors)))
    return starts.selectExpr(
        "group",
        "start",
        *centre,
        *factor,
        "double('inf') AS log_determinant",
        "false AS settled",
    )


def _concentration_step(
    points: DataFrame, floors: Sequence[float], support: float
) -> DataFrame:
    """The next estimates, from points with their distances to the present ones."""
    size, fit = len(floors), ["group", "start"]
    terms = {f"m{row}": f"x{row}" for row in range(size)}
    terms |= {
        f"p{row}_{column}": f"x{row} * x{column}"
        for row, column in _lower_triangle_indices(size)
    }
    shell = F.floor(
        log2(greatest("distance", lit(_INNERMOST_SHELL))) * _SHELLS_PER_DOUBLING
    )
    shells = points.groupBy(*fit, shell.alias("shell")).agg(
        count("*").alias("points"),
        F.max("log_determinant").alias("previous"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )

    whole = Window.partitionBy(*fit)
    room = (
        support * F.sum("points").over(whole)
        - F.sum("points").over(whole.orderBy("shell"))
        + col("points")
    )
    taken = shells.withColumn("taken", least(room / col("points"), lit(1.0))).where(
        "taken > 0"
    )
    means = (
        expr(f"sum(taken * {name}) / sum(taken * points) AS {name}") for name in terms
    )
    moments = taken.groupBy(*fit).agg(F.max("previous").alias("previous"), *means)

    factor = []
    inflation = consistency_factor(size, support)
    for row, column in _lower_triangle_indices(size):
        covariance = f"{inflation}D * (p{row}_{column} - m{row} * m{column})"
        rest = covariance + "".join(
            f" - l{row}_{inner} * l{column}_{inner}" for inner in range(column)
        )
        entry = (
            f"sqrt({rest} + {floors[row] ** 2}D)"
            if row == column
            else f"({rest}) / l{column}_{column}"
        )
        factor.append(f"{entry} AS l{row}_{column}")
    return moments.selectExpr(
        *fit,
        *(f"m{row}" for row in range(size)),
        *factor,
        " + ".join(f"2 * ln(l{row}_{row})" for row in range(size))
        + " AS log_determinant",
        f"log_determinant > previous - {_LOG_DETERMINANT_TOLERANCE}D AS settled",
    )


def _chi_square_cdf(value: float, degrees: int) -> float:
    """By the power series of the lower incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    logs = (
        (shape + term) * math.log(half) - half - math.lgamma(shape + term + 1)
        for term in range(int(value) + 50)
    )
    return math.fsum(map(math.exp, logs))
