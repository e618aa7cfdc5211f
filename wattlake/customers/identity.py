"""Identity resolution: detect conflicting customer IDs and cluster related ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, greatest

from wattlake.customers.records import filter_records_with_id
from wattlake.functions.text import is_non_empty
from wattlake.operators.components import connected_components, star_edges
from wattlake.operators.frames import union_all
from wattlake.operators.joins import skew_join
from wattlake.operators.standardize import standardize
from wattlake.sources.scratch import materialize


def find_id_conflicts(raw_customers: DataFrame) -> DataFrame:
    """Return standardized IDs that map to multiple raw spellings, names or ID types."""
    standardized = standardize(
        raw_customers.withColumn("spelling", col("identificacion"))
    )
    return (
        standardized.filter(is_non_empty("identificacion"))
        .groupBy("identificacion")
        .agg(
            count("*").alias("row_count"),
            count_distinct("spelling").alias("spelling_count"),
            count_distinct("nombre").alias("name_count"),
            count_distinct("tipo_identificacion").alias("type_count"),
        )
        .filter(greatest("spelling_count", "name_count", "type_count") > 1)
    )


def cluster_ids_by_shared_name(customers: DataFrame) -> DataFrame:
    """Cluster IDs into connected components, linking IDs that share a name.

    `cluster_id` is the minimum ID in the cluster. An ID that shares no name forms its own cluster.
    """
    id_name_pairs = materialize(
        filter_records_with_id(customers)
        .select(col("identificacion").alias("node"), "nombre")
        .distinct()
    )
    named_pairs = id_name_pairs.filter(is_non_empty("nombre"))
    # Each name belongs to exactly one cluster, so count it once, under its minimum ID.
    min_id_per_name = named_pairs.groupBy("nombre").agg(F.min("node").alias("node"))
    node_rows = union_all([id_name_pairs.select("node"), min_id_per_name])
    name_counts = node_rows.groupBy("node").agg(count("nombre").alias("names"))
    labelled_ids = name_counts.join(
        connected_components(star_edges(named_pairs, ["nombre"], "node")),
        "node",
        "left",
    )
    members = materialize(
        labelled_ids.withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("id_count"),
        F.sum("names").alias("name_count"),
    )
    return skew_join(members.drop("names"), clusters, ["component"], "left").select(
        col("node").alias("identificacion"), "cluster_id", "id_count", "name_count"
    )
