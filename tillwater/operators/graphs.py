"""Iterative graph operators. Iterations are materialized to scratch storage to truncate lineage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    some,
    when,
    xxhash64,
)

from tillwater.operators.joins import join_aggregate
from tillwater.storage.scratch import StageMaterializer, cached, materialize

_STEPS_PER_WRITE = 5
_SALTS_PER_SHARE = 4


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its `component`, given edges (`a`, `b`).

    The minimum node itself is omitted. Uses the alternating large-star/small-star algorithm of
    Kiveris et al. (2014), which converges in few iterations even on long chains.
    """
    oriented = input_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    stages = StageMaterializer()
    edges = stages.advance(oriented.where("high != low").distinct())
    while not _is_star_forest(edges):
        edges = stages.advance(_large_star(edges))
        edges = stages.advance(_small_star(edges))
    return edges.toDF("node", "component")


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_aggregate(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_aggregate(edges, _lowest_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    unconverged = some(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each `node`'s PageRank `score` over weighted edges from `source` to `target`.

    Also returns `in_weight` and `out_weight`. The score of a dangling node (one with no outgoing
    edges) is redistributed across all nodes.
    """
    weight, zero = col("weight"), lit(0)
    endpoints = edges.select("target", weight, zero).union(
        edges.select("source", zero, weight)
    )
    nodes = materialize(
        endpoints.toDF("node", "in_weight", "out_weight")
        .groupBy("node")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
    )
    num_nodes = nodes.count()
    if num_nodes == 0:
        return nodes.withColumn("score", lit(0.0))

    shares = edges.join(nodes.withColumnRenamed("node", "source"), "source").select(
        "source", "target", (weight / col("out_weight") * damping).alias("share")
    )
    # Zero-weight self-loops retain nodes that have no incoming edges.
    shares = shares.union(nodes.select("node", "node", lit(0.0)))
    scores = nodes.select("node", lit(1 / num_nodes).alias("value"))
    stages = StageMaterializer()
    with _prepartition_edges(shares) as compute_contributions:
        for _ in range(iterations):
            observation = Observation()
            observed = _sum_inflow(compute_contributions(scores)).observe(
                observation, F.sum("value").alias("sum")
            )
            inflow = stages.advance(observed)
            # Scores sum to 1, so redistribute the mass not propagated along edges uniformly.
            scores = inflow.withColumn(
                "value", col("value") + (1 - observation.get["sum"]) / num_nodes
            )
    return nodes.join(scores.withColumnRenamed("value", "score"), "node")


def propagate(
    values: DataFrame, shares: DataFrame, steps: int, renewed: DataFrame | None = None
) -> DataFrame:
    """Propagate each `node`'s `value` from `source` to `target`, weighted by `share`.

    Runs `steps` iterations, adding the values in `renewed` after each one. Nodes that receive no
    contribution are omitted.
    """
    stages = StageMaterializer()
    with _prepartition_edges(shares) as compute_contributions:
        for step in range(1, steps + 1):
            values = _sum_inflow(compute_contributions(values), renewed)
            if step % _STEPS_PER_WRITE == 0 or step == steps:
                values = stages.advance(values)
    return values


def salt_edges(shares: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges partitioned by `source` and `salt`, and the hubs with their number of `salts`.

    A hub has more outgoing edges than an average partition holds, so there are fewer hubs than
    partitions.
    """
    num_partitions = int(shares.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges_per_partition = shares.count() // num_partitions + 1
    skewed_sources = (
        shares.groupBy("source").count().where(col("count") > edges_per_partition)
    )
    num_salts = ceil(_SALTS_PER_SHARE * col("count") / edges_per_partition).alias(
        "salts"
    )
    hubs = materialize(skewed_sources.select("source", num_salts))
    salt = pmod(xxhash64("target"), coalesce("salts", lit(1))).alias("salt")
    salted = shares.join(broadcast(hubs), "source", "left").select(
        *shares.columns, salt
    )
    return (
        salted.repartition("source", "salt").sortWithinPartitions("source", "salt"),
        hubs,
    )


@contextmanager
def _prepartition_edges(
    shares: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes per-edge contributions from node values.

    The edges are partitioned, sorted and cached once, so calls don't shuffle or sort them again.
    """
    edges, hubs = salt_edges(materialize(shares))
    has_hubs = not hubs.isEmpty()

    def compute_contributions(values: DataFrame) -> DataFrame:
        sources = values.withColumnRenamed("node", "source")
        num_salts = lit(1).cast("long")
        if has_hubs:
            sources = sources.join(broadcast(hubs), "source", "left")
            num_salts = coalesce("salts", num_salts)
        salt = explode(sequence(lit(0), num_salts - 1))
        joined = edges.join(sources.withColumn("salt", salt), ["source", "salt"])
        return joined.select("target", col("value") * col("share")).toDF(
            "node", "value"
        )

    with cached(edges):
        yield compute_contributions


def _sum_inflow(
    contributions: DataFrame, renewed: DataFrame | None = None
) -> DataFrame:
    incoming = contributions if renewed is None else contributions.unionByName(renewed)
    return incoming.groupBy("node").agg(F.sum("value").alias("value"))
