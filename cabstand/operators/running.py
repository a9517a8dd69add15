"""Running totals over groups of any size.

A window function sorts an entire group in one task. This module uses a hierarchical prefix sum instead: each group is
split into contiguous blocks, the block sums are accumulated recursively, and each block is offset by the total of the
preceding blocks. Block boundaries depend only on the values, so there is no sampling and retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, rint, shiftright, signum, when

from cabstand.operators.skew import detect_hot_keys, get_shuffle_partitions

_BLOCKS_PER_DOUBLING = (1 << 32, 1 << 10)


def integer_blocks(col_name: str) -> list[Column]:
    """Return fine and coarse block ids for a 64-bit key that is unique within its group.

    A fine block spans 16,384 keys, and a coarse block spans 16.8 million fine blocks.
    """
    return [shiftright(col(col_name).cast("long"), bits) for bits in (14, 38)]


def real_blocks(col_name: str) -> list[Column]:
    """Return fine and coarse log-scale block ids for distinct doubles.

    A fine block holds at most 1.5 million values, and a coarse block spans 0.07% of its values' magnitude.
    """
    value = col(col_name).cast("double")
    biased_log2 = log2(F.abs(value)) + 1100
    signed_log2 = when(value == 0, 0.0).otherwise(signum(value) * biased_log2)
    return [rint(signed_log2 * scale) for scale in _BLOCKS_PER_DOUBLING]


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    weights: Sequence[str],
    blocks: Sequence[Column],
) -> DataFrame:
    """Add an inclusive running total (`<weight>_so_far`) and a group total (`<weight>_in_all`) for each weight.

    Rows are grouped by `keys` and sorted by `order`. `blocks` lists block id expressions from finest to coarsest, each
    non-decreasing in `order`. A row with a null `order` is an initial offset: it is summed first and is not returned.
    """
    with_offsets, block_cols = _split_into_blocks(rows, keys, weights, blocks)
    return _compute_window_totals(
        with_offsets, [*keys, *block_cols], order, weights
    ).drop(*block_cols)


def running_totals_by_key(
    rows: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` for skewed keys, ordered by a unique integer column.

    Most keys have one or two rows, but some may have billions. Only hot keys are split into blocks, to avoid shuffling
    small groups once per level. Hot-key rows compress so well that Spark's size-based coalescing would merge the blocks
    back into one task, so the partition count is set explicitly.
    """
    is_hot_key = detect_hot_keys(rows, keys)
    if is_hot_key is None:
        return running_totals(rows, keys, order, weights, [])
    unskewed_totals = running_totals(rows.where(~is_hot_key), keys, order, weights, [])
    with_offsets, block_cols = _split_into_blocks(
        rows.where(is_hot_key), keys, weights, integer_blocks(order)
    )
    repartitioned = with_offsets.where(col(block_cols[0]).isNotNull()).repartition(
        get_shuffle_partitions(rows), block_cols[0]
    )
    return unskewed_totals.unionByName(
        _compute_window_totals(
            repartitioned, [*keys, *block_cols], order, weights
        ).drop(*block_cols)
    )


def _split_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    blocks: Sequence[Column],
) -> tuple[DataFrame, list[str]]:
    """Add block id columns and per-block offset rows, and return the result with the block column names."""
    block_cols = [f"_block{level}" for level in range(len(blocks))]
    return (
        _add_block_offsets(
            rows.withColumns(dict(zip(block_cols, blocks))), keys, block_cols, weights
        ),
        block_cols,
    )


def _add_block_offsets(
    rows: DataFrame, keys: Sequence[str], blocks: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add one offset row per finest-level block, holding the sum of all preceding blocks and the group total."""
    if not blocks:
        return rows
    block_col, *coarser_cols = blocks
    block_sums = rows.groupBy(*keys, *blocks).agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets = _compute_window_totals(
        _add_block_offsets(block_sums, keys, coarser_cols, weights),
        [*keys, *coarser_cols],
        block_col,
        weights,
    ).select(
        *keys,
        *blocks,
        *((col(f"{name}_so_far") - col(name)).alias(name) for name in weights),
        *(f"{name}_in_all" for name in weights),
    )
    return rows.unionByName(offsets, allowMissingColumns=True)


def _compute_window_totals(
    rows: DataFrame, keys: Sequence[str], order: str, weights: Sequence[str]
) -> DataFrame:
    """Compute running and group totals over one window. A per-block window takes the group total from its offset row."""
    window = Window.partitionBy(*keys).orderBy(col(order).asc_nulls_first())
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in weights:
        total_col = f"{name}_in_all"
        totals[f"{name}_so_far"] = F.sum(name).over(running_frame)
        totals[total_col] = (
            F.max(total_col).over(running_frame)
            if total_col in rows.columns
            else F.sum(name).over(full_frame)
        )
    return rows.withColumns(totals).where(col(order).isNotNull())
