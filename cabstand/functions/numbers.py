"""Rounding and predicates for doubles that may be null, NaN or infinite."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    format_string,
    from_json,
    greatest,
    least,
    lit,
    raise_error,
    rint,
    signum,
    when,
)


def constant(values: list | dict, data_type: str) -> Column:
    """Build a `data_type` literal from lists or dicts of finite numbers, sent to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), data_type)


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def positive_up_to(value: Column, max_value: float) -> Column:
    """Return whether the value is above zero and at most `max_value`."""
    return (value > 0) & (value <= max_value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range `[low, high]`. Null becomes `low` and NaN becomes `high`."""
    return least(greatest(value, lit(low)), lit(high))


def round_numeric(value: Column, scale: int = 2) -> Column:
    """Round to 15 significant digits, then to `scale` decimals, half away from zero.

    The first step removes floating-point error, so 1.0049999999999997 is treated as 1.005 and rounds to 1.01.
    Null, NaN and infinite values pass through.
    """
    return F.round(
        format_string("%.15g", value.cast("double")).try_cast("double"), scale
    )


def round_up_to(value: Column, step: int = 1) -> Column:
    """Round up to the nearest multiple of `step` and cast to an integer."""
    return (ceil(ceil(value) / step) * step).cast("int")


def whole_cents(dollars: Column) -> Column:
    """Convert dollars to whole cents, rounding half away from zero. Cheap enough to apply to every row."""
    return rint(dollars * 100 + signum(dollars) * 1e-7)


def zero_if_null(value: Column) -> Column:
    """Replace null with 0, e.g. for an aggregate over no values."""
    return coalesce(value, lit(0.0))


def truncate_to_int(value: Column, column_name: str) -> Column:
    """Truncate toward zero. A 32-bit overflow fails the job, whether or not ANSI mode is enabled."""
    error_message = concat(
        lit(f"{column_name} does not fit a 32-bit integer: "), value.cast("string")
    )
    return when(
        value.isNotNull(), coalesce(value.try_cast("int"), raise_error(error_message))
    )
