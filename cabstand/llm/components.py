"""Incremental connected components, stored in Spark as a node-to-root lookup table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from cabstand.operators.skew import Lookup
from cabstand.workspace import materialize


@dataclass(frozen=True)
class Components:
    """Connected components of integer nodes, each rooted at its smallest node. `roots` maps only non-root nodes."""

    roots: Lookup | None = None

    def resolve(self, df: DataFrame, node_col: str, spread_by: str) -> DataFrame:
        """Replace each node in `node_col` with its component root. Skewed join keys are salted using `spread_by`."""
        if self.roots is None:
            return df
        joined_df = self.roots.renamed(node_col, "root").attach(
            df, [node_col], spread_by=spread_by, how="left"
        )
        return joined_df.withColumn(node_col, coalesce("root", node_col)).select(
            *df.columns
        )

    def joined(self, edges_df: DataFrame) -> "Components":
        """Return the components after adding `edges_df`, which has two columns of node ids.

        Each iteration attaches every component to its smallest lower-numbered neighbour, then contracts the edges. A
        component with edges that is not merged in one iteration is merged in the next, so n nodes take O(log n)
        iterations.
        """
        components = self
        edges_df = edges_df.toDF("low", "high")
        while not (edges_df := materialize(components._contracted(edges_df))).isEmpty():
            new_roots = _compress_paths(
                edges_df.groupBy(col("high").alias("node")).agg(
                    F.min("low").alias("parent")
                )
            )
            if components.roots is not None:
                remapped_df = Components(new_roots).resolve(
                    components.roots.rows, "parent", "node"
                )
                new_roots = Lookup.of(
                    remapped_df.unionByName(new_roots.rows).repartition("node")
                )
            components = Components(new_roots)
        return components

    def _contracted(self, edges_df: DataFrame) -> DataFrame:
        resolved_df = self.resolve(
            self.resolve(edges_df, "low", "high"), "high", "low"
        ).where("low != high")
        return resolved_df.select(
            least("low", "high").alias("low"), greatest("low", "high").alias("high")
        ).distinct()


def _compress_paths(forest_df: DataFrame) -> Lookup:
    """Map each `node` to its root by pointer jumping: replace `parent` with the grandparent until convergence."""
    while True:
        parents = Lookup.of(forest_df)
        unresolved_df = parents.renamed("parent", "root").attach(
            parents.rows, ["parent"], spread_by="node", how="left_semi"
        )
        if unresolved_df.isEmpty():
            return parents
        forest_df = Components(parents).resolve(parents.rows, "parent", "node")
