"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source, the budget is allocated by weight, and each source's sampling rate is target / size. Each
document is emitted floor(rate) times, plus once more if a hash of its ID is below the rate's fractional part. Only the
aggregates are shuffled and sources are never collected to the driver, so this scales to any number of sources.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from cabstand.llm.columns import (
    group_key,
    pack_columns,
    hash_to_uniform,
    unpack_columns,
    word_count,
)
from cabstand.operators.running import real_blocks, running_totals
from cabstand.operators.skew import lookup_join
from cabstand.workspace import materialize

Weighting = Callable[[DataFrame], DataFrame]

_NAME_BLOCK_CHARS = 6


@dataclass(frozen=True)
class MixConfig:
    """Target weights and sampling limits for a source mix.

    `weighting` adds a `weight` column to a DataFrame with one row per `source`. The target size is `budget` times the
    corpus size. Sampling rates are capped at `max_rate`, with the excess redistributed to other sources by weight. If
    all sources are capped, the output is under budget. Sources with no positive weight or with size 0 are excluded.
    """

    weighting: Weighting
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.budget < math.inf and 0 < self.max_rate < math.inf):
            raise ValueError(
                "budget must be at least 0 and max_rate above 0, both finite"
            )


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Weighting:
    """Assign weights by source name, defaulting to `otherwise`. A None key matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(otherwise)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        def nulls_last(name: Column) -> Column:
            return struct(name.isNull().alias("missing"), name.alias("name"))

        name = col("source").cast("string")
        ordered = sources.withColumns({"order": nulls_last(name), "sources": lit(1)})
        ranked = running_totals(
            ordered,
            [],
            "order",
            ["sources"],
            [nulls_last(name.substr(1, _NAME_BLOCK_CHARS))],
        )
        weight = lit([float(weight) for weight in weights])[
            (col("sources_so_far") - 1) % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def count_copies(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Add the source-level `source_size`, `target` and `rate`, and the number of `copies` to emit per document.

    `docs` must have `doc_id` and `source`. `size` is a document's token count and defaults to the word count of its
    full `text`. Null sizes and null or empty texts count as 0 but are still sampled at their source's rate. A null
    source is its own group. Sampling depends only on the seed and `doc_id`, so it is reproducible. Rows with the same
    ID, including null, share a random draw but are each counted. Other columns are preserved unless they collide with
    the four output columns. Empty input produces empty output.
    """
    size = coalesce((word_count("text") if size is None else size).cast("long"), lit(0))
    sources = materialize(docs.groupBy("source").agg(F.sum(size).alias("source_size")))
    rates = _compute_sampling_rates(materialize(config.weighting(sources)), config)
    rows = pack_columns(
        docs,
        source_key=group_key("source"),
        draw=hash_to_uniform(lit(config.seed), col("doc_id")),
    )
    with_rates = lookup_join(rows, rates, ["source_key"], spread_by="draw")
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("long")
    return unpack_columns(
        with_rates.withColumn("copies", copies),
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged the number of times computed by `count_copies`."""
    size = word_count("text") if size is None else size
    counted = count_copies(
        pack_columns(docs, doc_id=col("doc_id"), source=col("source"), size=size),
        config,
        col("size"),
    )
    return unpack_columns(
        counted.select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
    )


def _compute_sampling_rates(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute rates by water-filling: each target is min(limit, level * weight), at the level that uses the budget.

    Sources hit their limits in order of limit / weight. Assuming the first k are capped gives a lower bound on the
    true level, and the correct k gives it exactly, so the level is the maximum over all k.
    """
    weight = col("weight").cast("double")
    limit = col("source_size") * float(config.max_rate)
    budget = sources.agg(F.sum("source_size") * float(config.budget)).scalar()
    breakpoints = sources.where(weight > 0).groupBy((limit / weight).alias("full_at"))
    breakpoints = breakpoints.agg(
        F.sum(limit).alias("limit"), F.sum(weight).alias("weight")
    )
    totals = running_totals(
        breakpoints, [], "full_at", ["limit", "weight"], real_blocks("full_at")[-1:]
    )
    remaining_budget = budget - (col("limit_so_far") - col("limit"))
    uncapped_weight = col("weight_in_all") - col("weight_so_far") + col("weight")
    level = (
        totals.select((remaining_budget / uncapped_weight).alias("level"))
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )

    target = when(weight > 0, least(limit, weight * level)).otherwise(0.0)
    rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
    return sources.select(
        group_key("source").alias("source_key"),
        "source_size",
        target.alias("target"),
        rate.alias("rate"),
    )
