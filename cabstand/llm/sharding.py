"""Assign rows to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential waiting time from a hash of the row's key and the child's name, divided
by its weight, and the child with the lowest time is selected. Selection probability is proportional to weight. Draws
are independent of siblings, so changing weights only moves rows into or out of the reweighted subtrees.

A shard may be reserved but vacant. It keeps its weight, so activating it changes no draws. If a subtree's lowest time
belongs to a vacant shard, the subtree is delayed until its earliest active shard. A shard that fills a vacancy or
starts a new region therefore receives its proportional share of rows, and no rows move between other shards.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from cabstand.llm.columns import (
    let,
    pack_columns,
    row_hash,
    hash_to_uniform,
    unpack_columns,
)
from cabstand.llm.crowds import add_row_number_by_range
from cabstand.operators.running import integer_blocks, running_totals
from cabstand.operators.skew import detect_hot_keys

_CHILDREN_SCHEMA = (
    "array<array<struct<salt:bigint,weight:double,target:int,delay:int>>>"
)
_NO_DELAY, _NEVER, _FIRST_COMPUTED_DELAY = 0, 1, 2


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A rack's or region's weight is the sum of its shard weights, including vacant shards."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    vacant: bool = False

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_layout(
    count: int, shards_per_rack: int = 5, racks_per_region: int = 4
) -> list[Shard]:
    """Build equally weighted shards 0 to `count` - 1, rack by rack, padding the last region with vacant shards.

    Increasing any count by one only moves rows to the new shard.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            number,
            f"region-{number // shards_per_region}",
            f"rack-{number // shards_per_rack}",
            vacant=number >= count,
        )
        for number in range(math.ceil(count / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key, hashed as a string. Null is treated as a regular key.

    Draws are only computed for children of nodes that are on the row's path or partly vacant.
    """
    _validate_layout(layout)
    regions, racks, shards = (_children_by_node(layout, depth) for depth in range(3))
    key_hash = xxhash64(lit(seed), key.cast("string"))
    fixed_delays = array(lit(0.0), lit(math.inf))

    def draw_wait_time(child: Column) -> Column:
        return -log(hash_to_uniform(key_hash, child.salt)) / child.weight

    def select_child(children: Column, delays: Column) -> Column:
        def score_child(child: Column) -> Column:
            return struct(
                (draw_wait_time(child) + delays[child.delay]).alias("time"),
                child.target.alias("target"),
            )

        return array_min(transform(children, score_child))

    def compute_level_delays(
        depth: int, node_children: Column, child_delays: Column
    ) -> Column:
        partly_vacant = lit(_partly_vacant_nodes(layout, depth)).cast("array<int>")

        def compute_node_delay(node: Column) -> Column:
            return select_child(node_children[node], child_delays).time - array_min(
                transform(node_children[node], draw_wait_time)
            )

        return concat(fixed_delays, transform(partly_vacant, compute_node_delay))

    def select_shard(rack_delays: Column) -> Column:
        region = let(
            compute_level_delays(1, racks, rack_delays),
            lambda delays: select_child(regions[0], delays).target,
        )
        rack = select_child(racks[region], rack_delays).target
        return select_child(shards[rack], fixed_delays).target

    return let(compute_level_delays(2, shards, fixed_delays), select_shard)


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    order_by: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add `shard`, derived from `key`, and `slot`, the zero-based row number in the shard by the integer `order_by`.

    Slots are computed in blocks of adjacent `order_by` values, so no task sorts a whole shard, even with hot keys.
    If duplicate or null values skew a block, the same slots are computed over equal-sized ranges instead.

    Null is treated as a regular key, and a null `order_by` sorts first. Ties and duplicate rows are preserved and get
    consecutive slots, ordered by row hash. Other columns pass through, including texts of any length, but existing
    `shard` and `slot` columns are overwritten. Empty input gives empty output.
    """
    sharded_df = pack_columns(
        df,
        shard=shard_for_key(col(key), layout, seed),
        place=coalesce(col(order_by).cast("long"), lit(-(1 << 63))),
        order=struct(col(order_by).alias("place"), row_hash(df).alias("tie")),
        rows=lit(1),
    )
    blocks = integer_blocks("place")
    if (
        detect_hot_keys(sharded_df.select(blocks[0].alias("block")), ["block"])
        is not None
    ):
        return unpack_columns(
            add_row_number_by_range(sharded_df, ["shard"], "order", "slot"),
            "shard",
            "slot",
        )
    numbered_df = running_totals(sharded_df, ["shard"], "order", ["rows"], blocks)
    return unpack_columns(
        numbered_df.withColumn("slot", col("rows_so_far") - 1), "shard", "slot"
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory as `shard=S/part=P`, one file per part, sorted by slot."""
    parts_df = sharded_df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)


def _validate_layout(layout: Sequence[Shard]) -> None:
    if all(shard.vacant for shard in layout):
        raise ValueError("a layout needs a shard that is not vacant")
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    if not all(0 < shard.weight < math.inf for shard in layout):
        raise ValueError(
            "weights must be positive and finite; mark a shard vacant to drain it"
        )


def _group_shards_by_node(
    layout: Sequence[Shard], depth: int
) -> dict[tuple, list[Shard]]:
    """Group shards by their node at `depth`: 0 is the root, 1 the regions, 2 the racks, 3 the shards themselves."""
    nodes = defaultdict(list)
    for shard in layout:
        nodes[shard.path[:depth]].append(shard)
    return nodes


def _partly_vacant_nodes(layout: Sequence[Shard], depth: int) -> list[int]:
    nodes = _group_shards_by_node(layout, depth).values()
    return [
        index
        for index, shards in enumerate(nodes)
        if len({shard.vacant for shard in shards}) == 2
    ]


def _children_by_node(layout: Sequence[Shard], depth: int) -> Column:
    """Build an array literal listing the children of each node at `depth`.

    A child's `target` is its index in the next level, or its shard number for a leaf. Its `delay` is an index into
    that level's delay array.
    """
    delay_indices = {
        node: index
        for index, node in enumerate(
            _partly_vacant_nodes(layout, depth + 1), _FIRST_COMPUTED_DELAY
        )
    }
    node_children = {path: [] for path in _group_shards_by_node(layout, depth)}
    for index, (path, shards) in enumerate(
        _group_shards_by_node(layout, depth + 1).items()
    ):
        salt = int(hashlib.sha256(repr(path).encode()).hexdigest()[:15], 16)
        weight = math.fsum(shard.weight for shard in shards)
        target = shards[0].number if path == shards[0].path else index
        delay_index = delay_indices.get(
            index, _NEVER if shards[0].vacant else _NO_DELAY
        )
        node_children[path[:-1]].append(
            f"struct({salt}L, {weight!r}D, {target}, {delay_index})"
        )
    arrays_sql = ", ".join(
        f"array({', '.join(children)})" for children in node_children.values()
    )
    return expr(f"array({arrays_sql})").cast(_CHILDREN_SCHEMA)
