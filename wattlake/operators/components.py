"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from wattlake.operators.joins import Lookup, skew_join
from wattlake.operators.skew import HOT_KEY_ROWS
from wattlake.sources.scratch import materialize, materialize_with_count


def star_edges(
    members: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges from each node to the minimum node in its group, avoiding all-pairs edges.

    Other columns are preserved. Single-member groups are dropped.
    """
    hubs = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("dst"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return (
        Lookup(hubs.drop("members"), group_cols)
        .add_to(members)
        .withColumnRenamed(node_col, "src")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` connected to another node by a (`src`, `dst`) edge.

    The component ID is an arbitrary node in the component. Each iteration maps every node to
    the minimum of itself and its neighbours under a new pseudo-random ordering. The graph shrinks
    by a constant factor per iteration, so even a long chain converges in O(log n) iterations,
    and fully contracted components drop out.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    labels = edges.select(
        col("src").alias("node"), col("src").alias("component")
    ).limit(0)
    contractions = []
    while edge_count:
        join_fn = skew_join if edge_count >= HOT_KEY_ROWS else DataFrame.join
        node_mapping = materialize(_find_min_neighbours(edges, seed=len(contractions)))
        contractions.append((node_mapping, join_fn))
        for endpoint in ("src", "dst"):
            mapped_edges = join_fn(
                edges.withColumnRenamed(endpoint, "node"),
                node_mapping,
                ["node"],
                "left",
            )
            edges = mapped_edges.drop("node").withColumnRenamed("into", endpoint)
        edges, edge_count = materialize_with_count(_normalize_edges(edges))
    for node_mapping, join_fn in reversed(contractions):
        joined = join_fn(
            node_mapping, labels.withColumnRenamed("node", "into"), ["into"], "left"
        )
        labels = joined.select("node", coalesce("component", "into").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    ]
    candidates = edges.withColumn("first", least(*ranked_endpoints))
    return (
        candidates.select(explode(array("src", "dst")).alias("node"), "first")
        .groupBy("node")
        .agg(F.min("first")["node"].alias("into"))
    )
