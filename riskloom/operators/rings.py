"""Fraud ring detection: connected components of accounts linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.skew import join_lookup, salted_join
from riskloom.schemas import LABEL
from riskloom.workspace import materialize

_NODE_BYTES = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``edges`` (two id columns) to the minimum node id in its component.

    Returns ``node`` and ``root``, excluding the roots themselves. Alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) converge in a logarithmic number of
    iterations, even on long chains, and never add edges. Each step is an aggregation and a lookup join, so a
    high-degree node is never processed by a single task.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while True:
        edges = materialize(edges.filter("high != low").distinct())
        num_edges, converged = _check_convergence(edges)
        if converged:
            return edges.toDF("node", "root")
        lookup_bytes = num_edges * _NODE_BYTES

        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = join_lookup(
            edges,
            min_neighbours,
            ["low"],
            "left",
            spread_by="high",
            lookup_bytes=lookup_bytes,
        )
        edges = materialize(large_star.selectExpr("high", "nvl(lowest, low) AS low"))

        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        small_star = join_lookup(
            edges,
            _min_neighbours(edges),
            ["high"],
            spread_by="low",
            lookup_bytes=lookup_bytes,
        )
        edges = small_star.selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )


def device_rings(purchases: DataFrame) -> DataFrame:
    """Return one row per account with its ring id (the ring's minimum ``user_id``) and the ring's totals.

    Expects purchases with no missing values.
    """
    usage = materialize(
        purchases.groupBy("user_id", "device_id").agg(
            F.count("*").alias("purchases"),
            F.count_if(F.col(LABEL) == 1).alias("frauds"),
        )
    )
    # Linking a device's accounts to its minimum user_id takes one edge per account rather than one per pair.
    owners = usage.groupBy("device_id").agg(F.min("user_id").alias("owner"))
    usage = materialize(
        salted_join(usage, owners, ["device_id"], spread_by="user_id").drop("device_id")
    )
    roots = connected_components(usage.select("user_id", "owner")).toDF(
        "user_id", "root"
    )

    members = materialize(
        usage.groupBy("user_id")
        .agg(
            F.count_if(F.col("user_id") == F.col("owner")).alias("devices"),
            F.sum("purchases").alias("purchases"),
            F.sum("frauds").alias("frauds"),
        )
        .join(roots, "user_id", "left")
        .withColumn("ring_id", F.coalesce("root", "user_id"))
    )
    ring_totals = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"),
        *[
            F.sum(name).alias(f"ring_{name}")
            for name in ("devices", "purchases", "frauds")
        ],
    )
    return salted_join(
        members.select("user_id", "ring_id"),
        ring_totals,
        ["ring_id"],
        spread_by="user_id",
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether the edges form stars: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, downward)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.sum("downward").alias("downward")
    )
    return tuple(
        degrees.selectExpr(
            "nvl(sum(downward), 0)", "count_if(downward > 0 AND degree > 1) = 0"
        ).first()
    )
