"""Utilities for processing text with NumPy inside Spark tasks, in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cabstand.filesystem import create_file
from cabstand.llm.columns import empty_if_null
from cabstand.workspace import new_scratch_path

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 512

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SMALL_INPUT_BYTES = 64 << 20
_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    archive_name = f"{_PACKAGE_DIR.name}.zip"
    if not _PACKAGE_DIR.is_dir() or any(
        file.endswith(f"/{archive_name}") for file in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    archive_path = f"{new_scratch_path(spark, 'code')}/{archive_name}"
    create_file(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small file-based input that has fewer files than cores. Return any other input unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.repartition(cores)
        if size_bytes <= _SMALL_INPUT_BYTES and 0 < len(df.inputFiles()) < cores
        else df
    )


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return make_valid_utf8(empty_if_null(text))


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply `func` to slices of complete, non-null texts in an Arrow UDF, returning a column of `return_type`."""
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in iter_slices(texts)])

    # The UDF is deterministic. Marking it otherwise stops Spark from re-evaluating it in every expression that uses it.
    return arrow_udf(process_batch, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices within `MAX_SLICE_BYTES` and `MAX_SLICE_ROWS`. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right"))
            - 1
            - start
        )
        row_count = min(max(rows_within_limit, 1), MAX_SLICE_ROWS)
        yield texts.slice(start, row_count)
        start += row_count


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the total length."""
    _, offsets_buffer, data_buffer = (
        binary_array := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]
