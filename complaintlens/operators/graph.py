"""Product groups: products linked, directly or through others, by a shared costed feature.

The graph has products and features as nodes, so no pair of products is ever made: a
feature shared by many products is a single node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.operators.components import connected_components


def connected_product_groups(costs: DataFrame) -> DataFrame:
    """One row per product_key: group_key (smallest product_key of its group), group_size."""
    product, feature = F.concat(F.lit("p"), "product_key"), F.concat(F.lit("f"), "feature")
    edges = costs.select("product_key", product.alias("product"), feature.alias("feature")).distinct()
    components = connected_components(edges, "product", "feature")
    grouped = (
        edges.select("product_key", "product").distinct()
        .join(components, F.col("product") == F.col("node"), "left")
        .select("product_key", F.coalesce("component", "product").alias("component"))
    )
    groups = grouped.groupBy("component").agg(F.min("product_key").alias("group_key"), F.count(F.lit(1)).cast("int").alias("group_size"))
    return grouped.join(groups, "component").select("product_key", "group_key", "group_size")
