"""Detect near duplicates with DartMinHash LSH, verifying every match against the full texts.

Exact duplicates are collapsed first, then texts are bucketed by signature band. No match within a bucket is lost,
regardless of bucket size, yet only a small fraction of its pairs is generated:

1. Compare each text with one pivot, the most central text in its buckets. This merges most duplicate clusters and
   resolves every bucket whose texts end up in a single cluster.
2. Regroup the texts in unresolved buckets by their rarest shingles, since near duplicates must share one of them
   (prefix filtering; Xiao et al., 2008). This excludes texts that only share boilerplate.
3. In each new bucket, compare the texts outside its largest cluster with the rest, in batches. Size and bitmap
   filters, which have no false negatives, leave few pairs for exact verification.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    max_by,
    md5,
    mode,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    unhex,
    when,
)

from cabstand.llm.columns import empty_if_null, pack_columns, row_hash, unpack_columns
from cabstand.llm.components import Components
from cabstand.llm.dart_minhash import band_keys, shingle_counts, compute_signatures
from cabstand.llm.workers import map_texts
from cabstand.operators.ordering import top_n_per_group
from cabstand.operators.skew import Lookup, lookup_join
from cabstand.workspace import materialize

_FIRST_BATCH, _LATER_BATCHES = 64, 512
_BITMAP_COLUMNS = [f"bits{part}" for part in range(16)]
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their lowercased word shingle multisets is at least `threshold`.
    A pair with similarity s shares a band with probability 1 - (1 - s ** band_size) ** bands. With the defaults, that
    is 0.9998 at the threshold and above 0.999999 for s >= 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_size: int = 7
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and shingles and bands cannot be empty"
            )


def cluster_near_duplicates(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the minimum doc_id in its connected component) and `class_size` for each row.

    Texts are never truncated. A text shorter than the shingle size counts as one shingle, so null, empty and blank
    texts form one cluster. Duplicate rows and rows with null or duplicate IDs are each clustered by their own text.
    `class_id` is null only if every ID in the cluster is. Other columns are ignored. Empty input produces empty output.
    """
    hashed = _compute_lsh_buckets(docs, nearness)
    clusters = _find_duplicate_clusters(docs, hashed, nearness)
    rows = clusters.attach(
        hashed.select("doc_id", "digest"), ["digest"], spread_by="doc_id", how="left"
    )
    return rows.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, nearness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping the row with the lowest `doc_id` and all its columns.

    Text and row hashes break ties, including for duplicate rows and clusters whose IDs are all null.
    """
    hashed = _compute_lsh_buckets(docs, nearness)
    rows = pack_columns(
        docs, doc_id=col("doc_id"), digest=_text_digest(), tie=row_hash(docs)
    )
    rows = _find_duplicate_clusters(docs, hashed, nearness).attach(
        rows, ["digest"], spread_by="doc_id", how="left"
    )
    is_unique = col("leads").isNull()
    is_canonical = col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    if hashed.groupBy("digest", "doc_id").count().where("count > 1").isEmpty():
        return unpack_columns(rows.where(is_unique | is_canonical))
    return unpack_columns(rows.where(is_unique)).union(
        unpack_columns(
            top_n_per_group(rows.where(is_canonical), ["digest"], ["tie"], 1)
        )
    )


def _text_digest() -> Column:
    return unhex(md5(empty_if_null("text")))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _compute_lsh_buckets(docs: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    def compute_bucket_keys(texts: pa.Array) -> pa.Array:
        multisets = shingle_counts(texts, nearness.shingle_words)
        signatures = compute_signatures(
            multisets, nearness.bands * nearness.band_size, nearness.seed
        )
        return _to_list_array(band_keys(signatures, nearness.bands))

    keys = map_texts(docs.sparkSession, "text", compute_bucket_keys, "array<long>")
    return materialize(
        docs.select("doc_id", _text_digest().alias("digest"), keys.alias("buckets"))
    )


def _find_duplicate_clusters(
    docs: DataFrame, hashed: DataFrame, nearness: SimilarityConfig
) -> Lookup:
    """Map each `digest` in a multi-row cluster to `class_id`, `class_size` and a canonical-text flag, `leads`."""
    texts = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    # Node IDs are nondeterministic, so materialize them before use.
    texts = materialize(texts.withColumn("node", monotonically_increasing_id()))
    members = _candidate_buckets(texts)
    candidates = Lookup.of(
        members.groupBy("node").agg(F.sum("texts").alias("centrality"))
    )
    shingles = _build_shingle_sets(
        docs,
        candidates.attach(texts, ["node"], spread_by="digest", how="left_semi"),
        nearness,
    )

    components = Components().joined(
        _confirmed(_select_pivots(members, candidates), shingles, nearness)
    )
    unresolved = _find_unresolved_nodes(members, components)
    if unresolved.row_count:
        sets = unresolved.attach(shingles, ["node"], spread_by="node")
        components = _add_remaining_edges(components, sets, nearness)

    grouped = components.resolve(
        texts.select("digest", "first_id", "copies", "node"), "node", "digest"
    )
    sort_key = struct(
        isnull("first_id"),
        col("first_id").alias("class_id"),
        col("digest").alias("leader"),
    )
    clusters = grouped.groupBy("node").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
    )
    clusters = clusters.where("class_size > 1").select(
        "node", "first.class_id", "first.leader", "class_size"
    )
    clustered = lookup_join(grouped, clusters, ["node"], spread_by="digest")
    return Lookup.of(
        clustered.select(
            "digest", "class_id", "class_size", expr("digest = leader").alias("leads")
        )
    )


def _candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the bucket size (`texts`) for buckets with more than one text."""
    members = texts.select(explode("buckets").alias("bucket"), "node")
    buckets = members.groupBy("bucket").agg(count("*").alias("texts"))
    return materialize(
        lookup_join(members, buckets.where("texts > 1"), ["bucket"], spread_by="node")
    )


def _select_pivots(members: DataFrame, candidates: Lookup) -> DataFrame:
    """Select a `pivot` for each `node`: the other node that most often has the highest centrality in its buckets."""
    scored = candidates.attach(members, ["node"], spread_by="bucket")
    bucket_pivots = scored.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).node.alias("pivot")
    )
    candidate_pivots = lookup_join(
        members, bucket_pivots, ["bucket"], spread_by="node"
    ).where("node != pivot")
    return materialize(
        candidate_pivots.groupBy("node").agg(mode("pivot").alias("pivot"))
    )


def _build_shingle_sets(
    docs: DataFrame, texts: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Compute `shingles` for each `node` in `texts` from one of its rows, treating repeated shingles as distinct.

    Each shingle flips one bit of `bitmap`, so Hamming distance is a lower bound on the symmetric difference's size.
    """

    def compute_features(batch: pa.Array) -> pa.Array:
        sets = shingle_counts(batch, nearness.shingle_words).unit_hashes()
        num_bits = 64 * len(_BITMAP_COLUMNS)
        bit_indices = (
            sets.value_parent_indices().to_numpy() * num_bits
            + sets.flatten().to_numpy() % num_bits
        )
        bitmaps = np.packbits(
            np.bincount(bit_indices, minlength=len(sets) * num_bits) % 2
        ).view(np.int64)
        return pa.StructArray.from_arrays(
            [sets, _to_list_array(bitmaps.reshape(len(sets), -1))],
            ["shingles", "bitmap"],
        )

    rows = docs.select("doc_id", "text", _text_digest().alias("digest"))
    rows = lookup_join(
        rows, texts.select("digest", "first_id", "node"), ["digest"], spread_by="doc_id"
    )
    rows = top_n_per_group(rows.where("doc_id <=> first_id"), ["node"], ["doc_id"], 1)
    sets = map_texts(
        docs.sparkSession,
        "text",
        compute_features,
        "struct<shingles:array<long>,bitmap:array<long>>",
    )
    return materialize(rows.withColumn("set", sets).select("node", "set.*"))


def _confirmed(
    pairs: DataFrame, shingles: DataFrame, nearness: SimilarityConfig
) -> DataFrame:
    """Keep the (`node`, `pivot`) pairs that meet the similarity threshold. Skewed pivots are broadcast."""
    shingles = shingles.select("node", "shingles")
    pairs = (
        Lookup(shingles, "merge")
        .renamed("pivot", "pivot_shingles")
        .attach(pairs, ["pivot"], spread_by="node")
    )
    pairs = pairs.join(shingles.hint("merge"), "node")
    overlap = size(array_intersect("shingles", "pivot_shingles"))
    size_sum = size("shingles") + size("pivot_shingles")
    return pairs.where(
        overlap >= _min_overlap_ratio(nearness) * size_sum - _ROUNDING_TOLERANCE
    ).select("node", "pivot")


def _min_overlap_ratio(nearness: SimilarityConfig) -> float:
    """Return the minimum overlap for two sets to match, as a fraction of the sum of their sizes."""
    return nearness.threshold / (1 + nearness.threshold)


def _find_unresolved_nodes(members: DataFrame, components: Components) -> Lookup:
    """Return each `node` and its component ID (`group`) from buckets that span multiple components."""
    members = _with_component_ids(members, components)
    buckets = (
        members.groupBy("bucket")
        .agg(expr("min(group) != max(group) AS mixed"))
        .where("mixed")
    )
    unresolved = lookup_join(
        members, buckets, ["bucket"], spread_by="node", how="left_semi"
    )
    return Lookup.of(unresolved.select("node", "group").distinct())


def _with_component_ids(members: DataFrame, components: Components) -> DataFrame:
    return components.resolve(
        members.withColumn("group", col("node")), "group", "bucket"
    )


def _add_remaining_edges(
    components: Components, sets: DataFrame, nearness: SimilarityConfig
) -> Components:
    """Add all near-duplicate edges between different components in `sets`.

    Pivots are removed from a bucket once compared with its members. A bucket is resolved when one component remains.
    """
    members = _prefix_buckets(sets, nearness)
    bitmaps = Lookup.of(
        sets.select(
            "node",
            *(
                col("bitmap")[part].alias(name)
                for part, name in enumerate(_BITMAP_COLUMNS)
            ),
        )
    )
    hamming = sum(
        bit_count(col(name).bitwiseXOR(col(f"pivot_{name}")))
        for name in _BITMAP_COLUMNS
    )
    max_dist = (1 - 2 * _min_overlap_ratio(nearness)) * (
        col("size") + col("pivot_size")
    ) + _ROUNDING_TOLERANCE
    prefilter = expr(
        "group != pivot_group and size <= pivot_reach and pivot_size <= reach"
    ) & (hamming <= max_dist)
    batch_size = _FIRST_BATCH
    while not members.isEmpty():
        members = _prune_candidates(_with_component_ids(members, components))
        selected = top_n_per_group(
            members.where("outside"),
            ["bucket"],
            [expr("size - reach"), "node"],
            batch_size,
        )
        pivots = bitmaps.attach(selected, ["node"], spread_by="bucket")
        pivot_cols = (
            col(name).alias(f"pivot_{name}")
            for name in ("group", "size", "reach", *_BITMAP_COLUMNS)
        )
        pivots = Lookup.of(
            pivots.select("bucket", "rank", col("node").alias("pivot"), *pivot_cols)
        )

        candidates = pivots.attach(
            bitmaps.attach(members, ["node"], spread_by="bucket"),
            ["bucket"],
            spread_by="node",
        )
        pairs = candidates.where(prefilter).selectExpr(
            "greatest(node, pivot) AS node", "least(node, pivot) AS pivot"
        )
        pairs = materialize(pairs.distinct())
        paired_nodes = Lookup.of(
            pairs.select(explode(array("node", "pivot")).alias("node")).distinct()
        )
        if paired_nodes.row_count:
            shingles = paired_nodes.attach(
                sets, ["node"], spread_by="node", how="left_semi"
            )
            components = components.joined(_confirmed(pairs, shingles, nearness))

        pending = pivots.where(col("rank") == batch_size).attach(
            members, ["bucket"], spread_by="node", how="left_semi"
        )
        processed = pivots.select("bucket", col("pivot").alias("node"))
        members = processed.attach(
            pending, ["bucket", "node"], spread_by="node", how="left_anti"
        )
        batch_size = _LATER_BATCHES
    return components


def _prefix_buckets(sets: DataFrame, nearness: SimilarityConfig) -> DataFrame:
    """Emit a `bucket` for each shingle that could be the rarest one a `node` shares with a match in another component.

    Such a pair can only overlap on that shingle and more frequent ones. This determines the node's `reach` in the
    bucket: an upper bound on the other text's `size`.
    """
    sized = sets.withColumn("size", size("shingles"))
    postings = sized.select(
        "node", "group", "size", explode("shingles").alias("bucket")
    )
    doc_freqs = postings.groupBy("bucket").agg(
        count("*").alias("uses"), expr("min(group) != max(group) AS shared")
    )
    doc_freqs = Lookup(materialize(doc_freqs.where("shared").drop("shared")), "merge")
    shared_postings = doc_freqs.attach(
        postings.drop("group"), ["bucket"], spread_by="node"
    )
    max_overlap = row_number().over(
        Window.partitionBy("node").orderBy(desc("uses"), "bucket")
    )
    max_match_size = (
        max_overlap / _min_overlap_ratio(nearness) - col("size") + _ROUNDING_TOLERANCE
    )
    members = shared_postings.select(
        "bucket", "node", "size", max_match_size.alias("reach")
    )
    return materialize(members.where(col("reach") >= nearness.threshold * col("size")))


def _prune_candidates(members: DataFrame) -> DataFrame:
    """Keep members that could have a match in their bucket, flagging those `outside` its largest component.

    In a matching pair, each text's `size` is at most the other's `reach`, so the smaller text has `size <= reach`.
    A member whose `reach` is below the size of the smallest such text in a bucket cannot have a match there.
    """
    min_size = F.min(when(col("size") <= col("reach"), col("size")))
    groups = members.groupBy("bucket", "group").agg(
        count("*").alias("texts"), min_size.alias("smallest")
    )
    buckets = groups.groupBy("bucket").agg(
        count("*").alias("groups"),
        max_by("group", "texts").alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    members = lookup_join(
        members,
        buckets.where("groups > 1 and smallest is not null"),
        ["bucket"],
        spread_by="node",
    )
    candidates = members.where("reach >= smallest")
    return materialize(
        candidates.selectExpr(
            "bucket", "node", "group", "size", "reach", "group != largest AS outside"
        )
    )
