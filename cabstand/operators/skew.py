"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from cabstand.workspace import materialize

KEY_HASH_BUCKETS = 1 << 15
MIN_HOT_ROWS = 1 << 15
MAX_BROADCAST_BYTES = 32 << 20


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with a disproportionate share of `rows`, or None if there are none.

    Rows are counted per hash bucket, so at most `KEY_HASH_BUCKETS` counts are shuffled and collected regardless of key
    cardinality. The few keys that collide with a hot key are also treated as hot, which is harmless.
    """
    bucket = xxhash64(*keys).bitwiseAND(KEY_HASH_BUCKETS - 1)
    bucket_counts = rows.groupBy(bucket.alias("slot")).count()
    stats = bucket_counts.agg(
        F.sum("count").alias("rows"),
        collect_list(when(col("count") > MIN_HOT_ROWS, struct("slot", "count"))).alias(
            "full_slots"
        ),
    ).first()
    hot_buckets = [
        bucket_id
        for bucket_id, size in stats.full_slots
        if size > 2 * stats.rows / KEY_HASH_BUCKETS
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def fits_broadcast(row_count: int, column_count: int, variable_bytes: int = 0) -> bool:
    """Return whether the estimated size of flat rows, including string and binary data, is within the broadcast limit."""
    return row_count * (column_count + 1) * 8 + variable_bytes <= MAX_BROADCAST_BYTES


def choose_join_strategy(join_side: DataFrame) -> str:
    """Measure a flat, materialized DataFrame and return its join hint: 'broadcast' if small, otherwise 'merge'."""
    return _measure_join_side(join_side)[0]


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table and its join hint, reusable across joins."""

    rows: DataFrame
    strategy: str
    row_count: int | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Materialize `rows`, which must have a flat schema, and choose a join strategy by size."""
        rows = materialize(rows)
        return cls(rows, *_measure_join_side(rows))

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy of the lookup with its columns renamed."""
        return replace(self, rows=self.rows.toDF(*names))

    def select(self, *columns: Column | str) -> "Lookup":
        """Select columns from the lookup, keeping its join strategy."""
        return replace(self, rows=self.rows.select(*columns))

    def where(self, condition: Column) -> "Lookup":
        """Filter the lookup, keeping its join strategy."""
        return replace(self, rows=self.rows.where(condition), row_count=None)

    def attach(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        *,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join potentially skewed `rows` to the lookup. `how` must be inner, left, left_semi or left_anti.

        A small lookup is broadcast. Otherwise hot keys are salted across all shuffle partitions using the
        high-cardinality column `spread_by`, and only the lookup rows for those keys are replicated per salt.
        """
        is_hot_key = (
            None if self.strategy == "broadcast" else detect_hot_keys(rows, join_keys)
        )
        if is_hot_key is None:
            return rows.join(self.rows.hint(self.strategy), list(join_keys), how)
        num_salts = get_shuffle_partitions(rows)
        salted = rows.withColumn(
            "_salt",
            when(is_hot_key, pmod(F.hash(spread_by), lit(num_salts))).otherwise(0),
        )
        replicated = self.rows.withColumn(
            "_salt",
            explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))),
        )
        return salted.join(
            replicated.hint(self.strategy), [*join_keys, "_salt"], how
        ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a single-use lookup table. See `Lookup.attach`."""
    return Lookup.of(lookup).attach(rows, join_keys, spread_by=spread_by, how=how)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _measure_join_side(join_side: DataFrame) -> tuple[str, int]:
    if not all(isinstance(field.dataType, AtomicType) for field in join_side.schema):
        raise TypeError(
            f"cannot measure the nested columns of {join_side.schema.simpleString()}"
        )
    variable_width_cols = [
        field.name
        for field in join_side.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    row_count, *byte_counts = join_side.agg(
        count("*"), *(F.sum(octet_length(name)) for name in variable_width_cols)
    ).first()
    can_broadcast = fits_broadcast(
        row_count, len(join_side.columns), sum(filter(None, byte_counts))
    )
    return "broadcast" if can_broadcast else "merge", row_count
