"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from tallyhouse.frames import explode_structs
from tallyhouse.operators.skew import salted_join
from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` with an edge (``a``, ``b``) to another node.

    Each iteration maps every node to the minimum of itself and its neighbours, then drops
    self-loops. Iterations alternate between two orderings. Ordering by node ID contracts a star
    centred on its smallest node in one step. Ordering by a reseeded hash shrinks any graph,
    including long chains, by a constant factor, so the number of iterations is logarithmic and each
    costs less than the last.
    """
    mappings = []
    for iteration in count():
        edges = materialize(_symmetrize_edges(edges), "links")
        if edges.isEmpty():
            break
        mapping = materialize(_find_contraction_targets(edges, iteration), "moves")
        mappings.append(mapping)
        edges = _contract_edges(edges, mapping)

    labels = edges.select(col("a").alias("node"), col("b").alias("component"))
    for mapping in reversed(mappings):
        joined = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        component = coalesce("component", "target").alias("component")
        labels = materialize(joined.select("node", component), "labels")
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("a"), col(dst).alias("b")) for src, dst in ("ab", "ba")
    ]
    return explode_structs(edges.filter(col("a") != col("b")), directions).distinct()


def _find_contraction_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(iteration), endpoint) if iteration % 2 else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    return edges.groupBy(col("a").alias("node")).agg(
        F.min(least(sort_key("a"), sort_key("b")))["node"].alias("target"),
        F.count("*").alias("degree"),
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    # Keep the original endpoints until both joins are done: unlike the new ones, they uniquely
    # identify each edge, which salting needs to spread the edges of high-degree nodes.
    edges = edges.filter(col("a") < col("b"))
    for endpoint in "ab":
        endpoint_mapping = mapping.withColumnsRenamed(
            {"node": endpoint, "target": f"new_{endpoint}"}
        )
        edges = salted_join(
            edges, endpoint_mapping, [endpoint], "degree", ["a", "b"]
        ).drop("degree")
    return edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
