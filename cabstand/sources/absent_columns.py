"""Distinguish columns missing from a Parquet file from columns that contain nulls.

Spark infers a directory's schema from one file and reads columns missing from other files as nulls, so cleaning would
silently drop those rows. If the schema defines a default value for the column, the reader uses that instead. A sentinel
default that is unlikely to occur in real data therefore identifies rows from files with missing columns.
"""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

# Sentinel value for each data type, as a string. Each is unlikely to occur in real data.
_SENTINELS = {
    "byte": "-113",
    "short": "-32749",
    "integer": "-2147483629",
    "long": "-9223372036854775783",
    "float": "-3.1415927E37",
    "double": "-3.141592653589793E307",
    "string": "absent from this file",
    "timestamp": "1601-02-03 04:05:06.789012",
    "timestamp_ntz": "1601-02-03 04:05:06.789012",
}


def with_sentinel_defaults(schema: StructType, columns: Collection[str]) -> StructType:
    """Return a read schema in which `columns` default to a sentinel value when missing from a file."""
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    True,
                    {"EXISTS_DEFAULT": _sentinel_sql(field.dataType)},
                )
                if field.name in columns
                else field
            )
            for field in schema
        ]
    )


def has_sentinel(schema: StructType, columns: Collection[str]) -> Column:
    """Return a predicate that is true when any of `columns` equals its sentinel value."""
    conditions = (
        col(name).eqNullSafe(expr(_sentinel_sql(schema[name].dataType)))
        for name in columns
    )
    return reduce(operator.or_, conditions, lit(False))


def _sentinel_sql(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        literal = f"-{'9' * (data_type.precision - data_type.scale) or 0}.{'7' * data_type.scale}"
    else:
        literal = _SENTINELS[data_type.typeName()]
    return f"CAST('{literal}' AS {data_type.simpleString()})"
