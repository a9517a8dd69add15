"""Strict parsing of CSV fields.

Spark's casts accept padding, `1.0d`, `NaN` and dates without a time. In a CSV transfer file these indicate corruption,
so each field is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract
from pyspark.sql.types import DataType, DoubleType, IntegerType, TimestampNTZType

from cabstand.functions.numbers import finite_or_null

# Accepted format per type. Possessive quantifiers prevent backtracking, so very long fields match in linear time.
_PATTERNS = {
    TimestampNTZType(): r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?+",
    IntegerType(): r"[+-]?+\d++",
    DoubleType(): r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+",
}
_INFINITY_PATTERN = r"[+-]?+(?i:inf(?:inity)?+)"


def parse_field(
    text: Column, data_type: DataType, allow_infinite: bool = False
) -> Column:
    """Parse an unquoted or double-quoted field, returning null if it is empty or malformed.

    With `allow_infinite`, doubles also accept inf and infinity (case-insensitive). Numeric overflow is still malformed.
    """

    def extract_and_cast(pattern: str) -> Column:
        return regexp_extract(text, rf'\A("?+)({pattern})\1\z', 2).try_cast(data_type)

    if data_type != DoubleType():
        return extract_and_cast(_PATTERNS[data_type])
    finite_value = finite_or_null(extract_and_cast(_PATTERNS[data_type]))
    return (
        coalesce(finite_value, extract_and_cast(_INFINITY_PATTERN))
        if allow_infinite
        else finite_value
    )
