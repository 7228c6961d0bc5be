"""Graph algorithms whose iteration count is logarithmic in the longest path length.

Each iteration is materialized in the shared scratch directory. This truncates the lineage, so
query plans stay short and losing an executor recomputes at most part of one iteration.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkmill.operators.joins import join_dimension
from talkmill.sources.scratch import materialize

_NODES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the minimum node of their component, given undirected ``(a, b)`` edges.

    Returns ``node`` and ``component``, omitting each component's minimum, which is its own label.
    Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). It never adds edges and only aggregates each
    neighbourhood to its minimum, so a high-degree node's edges are never collected in one task.
    Between iterations each task runs a local union-find, saving most iterations on sparse graphs.
    """
    # Edges always point from the larger node to the smaller one.
    directed_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        directed_edges = materialize(
            _build_local_stars(directed_edges.distinct()), "links"
        )
        if _is_star_forest(directed_edges):
            return directed_edges.toDF("node", "component")
        directed_edges = _small_star(_large_star(directed_edges))


def _build_local_stars(edges: DataFrame) -> DataFrame:
    """Run union-find per partition, linking each node to the minimum of its local component."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(batches):
        parents = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def flush():
            stars = pa.record_batch(
                {"high": list(parents), "low": list(map(find_root, parents))}
            )
            parents.clear()
            return stars

        for batch in batches:
            for endpoints in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                low, high = sorted(map(find_root, endpoints))
                if low != high:
                    parents[high] = low
            if len(parents) > _NODES_PER_TASK:
                yield flush()
        if parents:
            yield flush()

    return edges.mapInArrow(contract_partition, "high string, low string")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.expr("high AS centre")).agg(F.expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_dimension(
        edges, _find_min_neighbours(edges), "low", "centre", spread_by="high"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_dimension(
        edges, _find_min_neighbours(edges), "high", "centre", spread_by="low"
    )
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or just one outgoing edge."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("max(points) AS points"), F.expr("count(*) AS links")
    )
    return degrees.filter("points = 1 AND links > 1").isEmpty()


def compute_subtree_sums(nodes: DataFrame, *measures: str) -> DataFrame:
    """Sum the measures over each ``node`` and all its descendants in the ``parent`` hierarchy.

    A node with a null or unknown parent is a root. Nodes in a cycle are mutually reachable, so
    they share one total, covering the cycle and all its descendants.

    Uses pointer doubling to avoid enumerating ancestor-descendant pairs. Before iteration k, a node
    holds the sum over its descendants fewer than 2^k levels down and points to its ancestor 2^k
    levels up. Each iteration propagates the sum to that ancestor and doubles the pointer.
    """
    state = materialize(
        nodes.selectExpr(
            "node", "parent AS ancestor", "node AS least_passed", *measures
        ),
        "chains",
    )
    node_values = state.select("node", *measures)
    prev_target_count = None
    while True:
        state = materialize(_double_pointers(state, measures), "chains")
        active_count, target_count, unconverged_count = state.selectExpr(
            "count(ancestor)",
            "count_if(is_target)",
            "count_if(is_target AND NOT settled)",
        ).collect()[0]
        if not active_count:
            return state.select("node", *measures)
        # Once the target count stops decreasing, the targets are exactly the nodes on cycles. Once
        # least_passed converges, it is the cycle's minimum node and serves as the cycle id.
        if target_count == prev_target_count and not unconverged_count:
            return _with_cycle_totals(state, node_values, measures)
        prev_target_count = target_count


def _double_pointers(state: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    ancestors = state.selectExpr(
        "node AS reached", "ancestor AS next", "least_passed AS least_ahead"
    )
    advanced_state = join_dimension(
        state, ancestors, "ancestor", "reached", spread_by="node"
    ).selectExpr(
        "node",
        "next AS ancestor",
        "least(least_passed, least_ahead) AS least_passed",
        "coalesce(least_passed <= least_ahead, true) AS settled",
        *measures,
    )
    propagated_sums = state.filter("ancestor IS NOT NULL").selectExpr(
        "ancestor AS node", *measures
    )
    return (
        advanced_state.unionByName(propagated_sums, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("ancestor", "least_passed", "settled")
            ),
            F.expr("count(*) > 1 AS is_target"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .filter("least_passed IS NOT NULL")
    )


def _with_cycle_totals(
    state: DataFrame, node_values: DataFrame, measures: tuple[str, ...]
) -> DataFrame:
    cycle_members = state.filter("is_target").selectExpr(
        "node AS member", "least_passed AS cycle"
    )
    cycle_totals = (
        node_values.join(state.select("node", "ancestor").dropna(), "node")
        .join(cycle_members, F.expr("ancestor = member"))
        .groupBy(F.expr("cycle AS summed_cycle"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    joined = join_dimension(
        cycle_members, cycle_totals, "cycle", "summed_cycle", spread_by="member"
    )
    member_totals = joined.selectExpr("member AS node", *measures)
    return (
        state.filter("NOT is_target")
        .select("node", *measures)
        .unionByName(member_totals)
    )
