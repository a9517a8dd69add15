"""Equal-width histogram bins over the observed range of a column."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, when


def bin_range(min_value: Column, max_value: Column) -> Column:
    """Return the histogram range as a `(lo, hi)` struct.

    Equal bounds are padded by 0.5 on each side. Null bounds default to 0 and 1.
    """
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    return struct(
        coalesce(min_value - margin, lit(0.0)).alias("lo"),
        coalesce(max_value + margin, lit(1.0)).alias("hi"),
    )


@dataclass(frozen=True)
class Bins:
    """`count` equal-width bins over a `bin_range`. Each includes its lower edge; the last includes both edges."""

    span: Column
    count: int

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"a histogram needs at least one bin, not {self.count}")

    def start(self, index: Column | int) -> Column:
        """Return the lower edge of bin `index`."""
        return (
            self.span["lo"] + (self.span["hi"] - self.span["lo"]) / self.count * index
        )

    def end(self, index: Column) -> Column:
        """Return the upper edge of bin `index`."""
        return when(index == self.count - 1, self.span["hi"]).otherwise(
            self.start(index + 1)
        )

    def index_of(self, value: Column) -> Column:
        """Return the bin index of a value within `span`.

        Uses binary search over the edges, because dividing by the bin width misassigns values that lie on an edge.
        """
        lo = self.span["lo"]
        width = (self.span["hi"] - lo) / self.count

        def bisect(first: int, last: int) -> Column:
            if first == last:
                return lit(first)
            middle = (first + last + 1) // 2
            return when(
                value < lo + width * middle, bisect(first, middle - 1)
            ).otherwise(bisect(middle, last))

        return bisect(0, self.count - 1)
