"""Degrees, PageRank and shortest paths for directed multigraphs.

A graph is a DataFrame of edges with ``src`` and ``dst`` columns. Results have one row per vertex,
keyed by ``id``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.numeric import double_literal
from tablelearn.operators.lookup import LookupTable
from tablelearn.operators.propagation import PregelRunner, VertexProgram
from tablelearn.runtime.frames import aggregate_by

DAMPING_FACTOR = 0.85
BASE_RANK = 0.15
# Supersteps per query. Six is also a multiple of the cycle lengths 1, 2 and 3.
STEPS_PER_CHECKPOINT = 6
# A delta must exceed the tolerance by this margin, so rounding error never decides what is sent.
_TOLERANCE_MARGIN = 1e-9


def explode_edge_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint ``id``. ``leaves`` is true for the source."""
    endpoints = (
        "array(struct(src AS id, true AS leaves), struct(dst AS id, false AS leaves))"
    )
    return edges.selectExpr("*", f"inline({endpoints})")


def compute_degrees(edges: DataFrame, **aggregations: str) -> DataFrame:
    """Return ``(id, in_degree, out_degree, degree)`` for each vertex.

    Extra ``aggregations`` are evaluated over the output of :func:`explode_edge_endpoints`.
    """
    return aggregate_by(
        explode_edge_endpoints(edges),
        ["id"],
        in_degree="count_if(NOT leaves)",
        out_degree="count_if(leaves)",
        degree="count(1)",
        **aggregations,
    )


def pagerank(
    edges: DataFrame, tolerance: float, vertices: DataFrame | None = None
) -> DataFrame:
    """Compute unnormalised PageRank, propagating only rank deltas above ``tolerance``.

    Returns ``(id, in_degree, out_degree, pagerank)``. ``vertices`` may list additional ids, with or
    without edges.
    """
    links, initial_ranks, program = _prepare_pagerank(
        edges, vertices, send_above=tolerance + _TOLERANCE_MARGIN
    )
    ranks = _run_until_convergence(links, initial_ranks, program)
    return ranks.selectExpr("id", "in_degree", "out_degree", "value AS pagerank")


def pagerank_until_convergence(
    edges: DataFrame, relative_error: float, vertices: DataFrame | None = None
) -> DataFrame:
    """Like :func:`pagerank`, but every rank is within ``relative_error`` of the exact solution.

    All deltas are propagated. The solution is linear in the base ranks, so once no pending delta
    exceeds a given fraction of the base rank, that fraction bounds every rank's relative error.

    Deltas in closed components decay slowly, but at a known rate, so their remaining contribution
    can be extrapolated as a geometric series (Haveliwala et al., 2003). The same bound then applies
    to the residual between the deltas and that series, and is usually met in half as many steps.
    """
    if relative_error <= 0:
        raise ValueError(f"the relative error must be positive: {relative_error}")
    links, ranks, program = _prepare_pagerank(edges, vertices, send_above=0.0)
    decay = DAMPING_FACTOR**STEPS_PER_CHECKPOINT
    residual = f"abs(coalesce(signal, 0D) - {double_literal(decay)} * old_signal) / {double_literal(1 - decay)}"
    with PregelRunner(links, program) as runner:
        while True:
            ranks = ranks.withColumns(
                {"old_value": ranks.value, "old_signal": ranks.signal}
            )
            ranks, metrics = runner.advance(
                ranks,
                STEPS_PER_CHECKPOINT,
                pending="coalesce(max(signal), 0D)",
                unforeseen=f"coalesce(max({residual}), 0D)",
            )
            if min(metrics.values()) <= relative_error * BASE_RANK:
                break
    tail_factor = (
        decay / (1 - decay) if metrics["unforeseen"] < metrics["pending"] else 0.0
    )
    extrapolated_rank = (
        f"value + {double_literal(tail_factor)} * (value - old_value) AS pagerank"
    )
    return ranks.selectExpr("id", "in_degree", "out_degree", extrapolated_rank)


def normalise_ranks(ranks: DataFrame) -> DataFrame:
    """Scale ``pagerank`` so that it sums to the number of vertices."""
    mean = ranks.selectExpr("avg(pagerank)").scalar()
    return ranks.withColumn("pagerank", F.col("pagerank") / mean)


def compute_shortest_paths(
    edges: DataFrame, cost: str, source: int | str, max_hops: int | None = None
) -> DataFrame:
    """Return ``(id, cost)`` with the minimum path cost from ``source``, or infinity if unreachable.

    ``cost`` is a SQL expression for the edge cost; edges with a null or negative cost are ignored.
    Uses Bellman-Ford, relaxing only the outgoing edges of vertices whose cost just decreased.
    """
    min_cost = f"min(if({cost} >= 0, {cost}, NULL))"
    links = LookupTable.of(aggregate_by(edges, ["src", "dst"], weight=min_cost))
    source_cost = F.when(F.col("id") == source, 0.0)
    initial_costs = aggregate_by(
        explode_edge_endpoints(links.table), ["id"], fan_out="count_if(leaves)"
    ).withColumns({"value": source_cost.otherwise(math.inf), "signal": source_cost})
    program = VertexProgram(
        message="signal + weight",
        value="least(max(value), min(message))",
        signal="if(min(message) < max(value), min(message), NULL)",
    )
    return _run_until_convergence(links, initial_costs, program, max_hops).selectExpr(
        "id", "value AS cost"
    )


def _prepare_pagerank(
    edges: DataFrame, vertices: DataFrame | None, send_above: float
) -> tuple[LookupTable, DataFrame, VertexProgram]:
    """Build the links, initial ranks and vertex program for PageRank.

    Parallel edges are merged into one weighted link.
    """
    links = LookupTable.of(aggregate_by(edges, ["src", "dst"], weight="count(1)"))
    endpoints = explode_edge_endpoints(links.table)
    if vertices is not None:
        endpoints = endpoints.unionByName(
            vertices.select("id"), allowMissingColumns=True
        )

    def signal_sql(delta: str, out_degree: str) -> str:
        return f"if({out_degree} > 0 AND {delta} > {double_literal(send_above)}, {delta}, NULL)"

    base_rank = double_literal(BASE_RANK)
    delta = f"{double_literal(DAMPING_FACTOR)} * sum(message)"
    initial_ranks = aggregate_by(
        endpoints,
        ["id"],
        fan_out="count_if(leaves)",
        in_degree="sum(if(NOT leaves, weight, 0))",
        out_degree="sum(if(leaves, weight, 0))",
    ).selectExpr(
        "*", f"{base_rank} AS value", f"{signal_sql(base_rank, 'out_degree')} AS signal"
    )
    program = VertexProgram(
        message="signal * weight / out_degree",
        value=f"max(value) + coalesce({delta}, 0D)",
        signal=signal_sql(delta, "max(out_degree)"),
    )
    return links, initial_ranks, program


def _run_until_convergence(
    links: LookupTable,
    vertices: DataFrame,
    program: VertexProgram,
    max_steps: int | None = None,
) -> DataFrame:
    """Run ``program`` until no vertex has a signal or ``max_steps`` is reached.

    Supersteps after convergence are no-ops.
    """
    remaining_steps = math.inf if max_steps is None else max_steps
    with PregelRunner(links, program) as runner:
        while True:
            num_steps = min(remaining_steps, STEPS_PER_CHECKPOINT)
            vertices, metrics = runner.advance(
                vertices, num_steps, signals="count(signal)"
            )
            remaining_steps -= num_steps
            if not metrics["signals"] or not remaining_steps:
                return vertices
