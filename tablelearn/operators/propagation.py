"""Pregel-style message passing for iterative graph algorithms, using joins and aggregations.

The links ``(src, dst, weight)`` are distributed once: broadcast if their measured size allows, and
otherwise partitioned and cached, with the links of high-degree vertices sharded. Each superstep
then shuffles only the vertices and their messages, and messages to a hot vertex are combined
map-side.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.lookup import LookupTable, get_shuffle_partitions
from tablelearn.runtime.frames import aggregate_by
from tablelearn.runtime.scratch import pin_measuring

LINKS_PER_SHARD = 50_000


@dataclass(frozen=True)
class VertexProgram:
    """The SQL expressions that define one superstep.

    A vertex with a non-null ``signal`` sends ``message`` along each outgoing link. Its new
    ``value`` and ``signal`` are aggregates over its previous ``value`` and the ``message`` column
    of its incoming messages.
    """

    message: str
    value: str
    signal: str


class PregelRunner:
    """Runs a vertex program on a graph. Use as a context manager to unpersist the cached links.

    The vertex DataFrame has the columns ``id``, ``fan_out`` (the number of outgoing links),
    ``value`` and ``signal``. Any other numeric columns are passed through.
    """

    def __init__(self, links: LookupTable, program: VertexProgram) -> None:
        self._rule = program
        if links.fits:
            self._shards = "1"
            self._links = F.broadcast(
                links.table.selectExpr("src AS id", "0 AS shard", "dst", "weight")
            )
        else:
            self._shards = f"CAST(fan_out DIV {LINKS_PER_SHARD} + 1 AS INT)"
            self._links = _shard_and_cache(links.table, self._shards)

    def advance(
        self, vertices: DataFrame, num_steps: int, **aggregations: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run ``num_steps`` supersteps as one query; return checkpointed vertices and metrics."""
        for _ in range(num_steps):
            vertices = self._step(vertices)
        return pin_measuring(vertices, **aggregations)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()

    def _step(self, vertices: DataFrame) -> DataFrame:
        """Run one superstep: send messages, aggregate them and update the vertices.

        Each vertex also passes through the join in sentinel shard -1, which matches no links and
        carries its state into the aggregation. The vertices are therefore scanned once, and the
        query plan does not branch when supersteps are chained.
        """
        state_columns = [
            column for column in vertices.columns if column not in ("id", "signal")
        ]
        last_shard = f"if(signal IS NULL, -1, {self._shards} - 1)"
        messages_and_state = (
            vertices.selectExpr("*", f"explode(sequence(-1, {last_shard})) AS shard")
            .join(self._links, ["id", "shard"], "left")
            .selectExpr(
                "coalesce(dst, id) AS id",
                f"if(dst IS NULL, NULL, {self._rule.message}) AS message",
                *(
                    f"if(shard = -1, {column}, NULL) AS {column}"
                    for column in state_columns
                ),
            )
        )
        update_exprs = {"value": self._rule.value, "signal": self._rule.signal}
        return aggregate_by(
            messages_and_state,
            ["id"],
            **{column: f"max({column})" for column in state_columns} | update_exprs,
        )


def _shard_and_cache(links: DataFrame, num_shards_expr: str) -> DataFrame:
    shard_counts = aggregate_by(links, ["src"], fan_out="count(1)").selectExpr(
        "src", f"{num_shards_expr} AS shards"
    )
    partitioned_links = (
        LookupTable.of(shard_counts.where("shards > 1"))
        .attach(links, ["src"])
        .selectExpr(
            "src AS id",
            "pmod(hash(dst), coalesce(shards, 1)) AS shard",
            "dst",
            "weight",
        )
        .repartition(get_shuffle_partitions(links.sparkSession), "id", "shard")
        .sortWithinPartitions("id", "shard")
        .persist()
    )
    # Spark only uses a cache's partitioning once the cache is materialised.
    partitioned_links.count()
    return partitioned_links
