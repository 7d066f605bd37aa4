"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

The number of iterations is logarithmic in component size, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, pmod, xxhash64

from liftscope.runtime import materialize, get_task_slots


def component_roots(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, map each non-root ``node`` to ``root``, the smallest node in its component."""
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        neighbors = with_group_min(_symmetrize_edges(edges), "node", "other")
        large_star = neighbors.filter("other > node").selectExpr(
            "other AS node", "least(node, smallest) AS other"
        )
        smaller_neighbors = with_group_min(large_star, "node", "other")
        small_star = smaller_neighbors.selectExpr(
            "IF(other = smallest, node, other) AS node", "smallest AS other"
        )
        edges = materialize(small_star.distinct())
    return edges.withColumnRenamed("other", "root")


def with_group_min(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Add each group's minimum value as ``smallest``. The join is salted by value to spread hot keys across tasks."""
    salted = df.withColumn(
        "salt", pmod(xxhash64(value_col), get_task_slots(df.sparkSession))
    )
    group_mins = salted.groupBy(group_col).agg(
        F.min(value_col).alias("smallest"), collect_set("salt").alias("salts")
    )
    salted_mins = group_mins.select(
        group_col, "smallest", explode("salts").alias("salt")
    )
    return salted.join(salted_mins, [group_col, "salt"]).drop("salt")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return nodes.filter("degree > 1 AND smallest < node").isEmpty()
