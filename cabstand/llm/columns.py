"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Returns an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text. Returns 0 for null."""
    return size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def shingle_hashes(words: Column, shingle_size: int) -> Column:
    """Return the 64-bit hash of each word shingle, in order.

    An array with fewer than `shingle_size` words, including an empty one, produces a single short shingle.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_size, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(word_hashes, start + i) for i in range(shingle_size))
            ),
        )

    return let(transform(words, lambda word: xxhash64(word)), hash_shingles)


def hash_to_uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def group_key(*column_names: str) -> Column:
    """Build a null-safe join key: one non-null string per combination of column values."""
    return to_json(array(*(col(name).cast("string") for name in column_names)))


def pack_columns(rows: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `temp_columns` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unpack_columns(rows: DataFrame, *keep_columns: str) -> DataFrame:
    """Reverse `pack_columns`, retaining `keep_columns`, which overwrite any input columns of the same name."""
    row = col("row")
    for name in keep_columns:
        row = row.withField(name, col(name))
    return rows.select(row.alias("row")).select("row.*")


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tiebreaker.

    Maps and variants are cast to string because Spark cannot hash them directly.
    """
    columns = []
    for name, dtype in rows.dtypes:
        column = col("`" + name.replace("`", "``") + "`")
        columns.append(
            column.cast("string") if "map<" in dtype or "variant" in dtype else column
        )
    return xxhash64(*columns)
