"""Two iterative graph algorithms on edge tables. Iteration counts are logarithmic in the longest path length.

Each iteration is written to a table instead of being checkpointed. A checkpoint retains the planner's size
estimate, which every join multiplies, so after a dozen iterations the estimate is so large that planning hangs.
A high-degree node or a giant component is a hot key in every join here, so all joins use ``join_lookup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.scratch import spill


def find_terminal_nodes(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the terminal ``target`` of its chain using pointer jumping.

    Each node must have at most one outgoing link. Nodes whose chain leads into a cycle have no terminal
    node and are excluded. Each iteration points every node at its target's target.
    """
    pointers = spill(links.selectExpr("node", "target", "false AS at_end"), "pointers")
    prev_unresolved_count = None
    while True:
        next_hops = pointers.toDF("target", "next_target", "next_at_end")
        next_pointers = join_lookup(pointers, next_hops, "target", "left").selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "coalesce(next_at_end, true) AS at_end",
        )
        pointers = spill(next_pointers, "pointers")
        # Each iteration resolves at least one more node, unless all remaining chains lead into cycles.
        unresolved_count = pointers.filter("NOT at_end").count()
        if unresolved_count in (0, prev_unresolved_count):
            return pointers.filter("at_end").drop("at_end")
        prev_unresolved_count = unresolved_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between numeric IDs ``a`` and ``b``.

    Uses randomized graph contraction: each iteration maps every node to the node with the lowest
    pseudo-random priority among itself and its neighbours, then continues on the contracted graph. The graph
    shrinks by a constant factor on average, and no component is ever collected into a single task.
    Priorities are reseeded every two iterations, which is enough to fully contract any star graph.
    """
    leader_maps = []
    edges = spill(edges.select("a", "b"), "edges")
    while not edges.isEmpty():
        seed = len(leader_maps) // 2
        candidate_expr = (
            f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS candidate"
        )
        leaders = (
            edges.selectExpr("explode(array(a, b)) AS node", candidate_expr)
            .groupBy("node")
            .agg(F.expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS component"))
        )
        leader_maps.append(spill(leaders, "leaders"))
        for end in ("a", "b"):
            edges = (
                join_lookup(edges, leader_maps[-1].toDF(end, "leader"), end)
                .drop(end)
                .withColumnRenamed("leader", end)
            )
        edges = spill(
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            "edges",
        )

    components = leader_maps.pop() if leader_maps else edges.toDF("node", "component")
    for leaders in reversed(leader_maps):
        merged = join_lookup(
            leaders, components.toDF("component", "merged_into"), "component", "left"
        )
        components = spill(
            merged.selectExpr("node", "coalesce(merged_into, component) AS component"),
            "components",
        )
    return components
