"""Synthetic texts and DataFrames for testing the text operators."""

import itertools
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

_SYLLABLES = "ka lo mi ne tu ra sen vil or da pé shu ben ix ga".split()
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=length)
]
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 10) for rank in range(len(_WORDS)))
)

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row rows order place rank tie digest node root group draw size weight source_key content_key words lines link "
    "kind parsed count _salt _block0 a.b odd`name"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random sentences with `num_words` words in total."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for word in rng.choices(_WORDS, cum_weights=_CUMULATIVE_WEIGHTS, k=num_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).rstrip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in `text` with unique placeholders."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    tokens = words((text or "").lower())
    return [
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, (*row, "en", "web"))) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add each potentially conflicting column, with its own name as the value, plus an unhashable map column."""
    extra_columns = (
        lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_names)
    )
    return df.select("*", *extra_columns, create_map(lit("key"), lit(1)).alias("tags"))


def assert_columns_preserved(df: DataFrame) -> None:
    """Assert that each of the `CONFLICTING_COLUMNS` added by `with_conflicting_columns` appears once, unchanged."""
    table = df.toArrow()
    assert len(table) and len(set(table.column_names)) == table.num_columns
    assert all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def assert_jvm_only_plan(plan: str) -> None:
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
