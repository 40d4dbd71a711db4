"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A path of n edges converges in about
log n iterations, and the edge count never grows. Every step is an aggregation and a join, so a node's adjacency list
is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmart.operators.joins import semi_join, lookup_join
from filingmart.operators.rules import find_duplicate_keys
from filingmart.runtime.scratch import IterationCheckpointer, materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``input_edges`` must have two non-null columns of the same orderable type.
    """
    oriented_edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    checkpointer = IterationCheckpointer()
    with checkpointer.next():
        edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        with checkpointer.next():
            edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: each node points to exactly one root, and no root points to another node."""
    multi_root_nodes = find_duplicate_keys(edges, ["node"]).select("node")
    intermediate_nodes = semi_join(
        edges.select("node"), edges.selectExpr("root AS node"), ["node"]
    )
    return multi_root_nodes.union(intermediate_nodes).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return materialize(
        lookup_join(edges, min_neighbours, ["root"]).selectExpr(
            "node", "coalesce(smallest, root) AS root"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_edges = lookup_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return materialize(new_edges.distinct())
