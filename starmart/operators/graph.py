"""Connected components and chain resolution in a logarithmic number of iterations.

Each iteration uses aggregations and joins that spread a high-degree node's edges across tasks.
Its result is written to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from starmart.operators.joins import skew_join
from starmart.workspace import spill


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to ``root``, the smallest node in its component.

    Roots themselves are omitted. Nodes can be of any orderable type; numbers are fastest. Uses
    the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which rewires each component until all of its nodes point to the smallest.
    """
    edges = spill(_orient_edges(undirected_edges, col("a"), col("b")).distinct())
    while not _is_star_forest(edges):
        edges = spill(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its terminal node by following ``target`` pointers.

    Sources must be unique. Returns ``source`` and ``end``; sources in or leading into a cycle have
    no terminal node and are omitted. Pointer jumping doubles the distance covered per iteration.
    """
    state = spill(
        pointers.select("source", "target", lit(False).alias("ended")).dropna()
    )
    unresolved_count = state.count()
    while unresolved_count:
        next_hops = state.select(
            col("source").alias("target"),
            col("target").alias("next_target"),
            col("ended").alias("next_ended"),
        )
        advanced = state.filter(~col("ended")).join(next_hops, "target", "left")
        advanced = advanced.select(
            "source",
            coalesce("next_target", "target").alias("target"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
        state = spill(state.filter("ended").unionByName(advanced))
        prev_count = unresolved_count
        unresolved_count = state.filter(~col("ended")).count()
        # Every iteration resolves a source of each acyclic chain, so no progress means only cycles.
        if unresolved_count == prev_count:
            break
    return state.filter("ended").select("source", col("target").alias("end"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient each edge from its ``high`` to its ``low`` node, dropping nulls and self-loops."""
    return edges.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("points_down") * count("*") > 1).alias("is_between")
    )
    return nodes.filter("is_between").isEmpty()
