"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the edges (long columns ``a`` and ``b``).

    Each round points every node to the first of itself and its neighbours, in
    an order drawn anew each round, and merges nodes with their targets. The
    graph shrinks by a constant factor a round, whatever its shape, so long
    chains take few rounds. A component is named by one of its nodes.
    """
    left = stored(edges.where("a <> b").distinct(), "edges")
    targets = []
    turn = 0
    while not left.isEmpty():
        def place(node: Column, turn: int = turn) -> Column:
            return F.struct(node.alias("order") if turn == 0 else F.xxhash64(node, F.lit(turn)).alias("order"),
                            node.alias("node"))

        both = left.unionAll(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(place(F.col("b"))).alias("first"))
                        .select("node", F.least("first", place(F.col("node")))["node"].alias("target")), "targets")
        targets.append(target)
        left = stored(left.join(target.toDF("a", "to_a"), "a").join(target.toDF("b", "to_b"), "b")
                      .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(), "edges")
        turn += 1
    if not targets:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = targets[0].toDF("node", "component")
    for target in targets[1:]:
        result = (result.join(target.toDF("component", "next"), "component", "left")
                  .select("node", F.coalesce("next", "component").alias("component")))
    return stored(result, "components")
