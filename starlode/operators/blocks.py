"""Join query rows to index rows by cell, in blocks of bounded size.

Queries that probe few cells are replicated to each of them in a shuffle. When they probe many, replication would grow
quadratically with the row count, so both sides are materialized once as blocks and each task reads one block of each.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starlode.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from starlode.session import materialize

MAX_RESIDENTS = 150_000
MAX_VISITORS = 150_000
# A materialized block is a single row, and Spark holds several copies of it in memory.
MAX_STORED_BYTES = 128 << 20

_MIN_QUERIES = 2_000
_BLOCKS_PER_CORE = 2
# Cost ratio: the number of materialized rows worth reading to avoid shuffling one row.
_READS_PER_COPY = 6

Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def _compute_cell_stats(
    probes: DataFrame, index_df: DataFrame, max_residents: int
) -> DataFrame:
    """Count the probes (``visits``), index rows (``residents``) and required ``shards`` of each non-empty cell."""
    return (
        probes.selectExpr("cell", "true AS visiting")
        .union(index_df.selectExpr("cell", "false"))
        .groupBy("cell")
        .agg(
            F.expr("count_if(visiting) AS visits"),
            F.expr("count_if(NOT visiting) AS residents"),
        )
        .filter("residents > 0")
        .withColumn("shards", F.expr(f"ceil(residents / {max_residents:d})"))
    )


def _blocks(
    df: DataFrame, skewed_cells: DataFrame, salt_col: str, other_salt_col: str
) -> GroupedData:
    """Salt one side of the join within each cell and replicate it across the other side's salt values."""
    salted = lookup_join(df, skewed_cells, "cell", "left").selectExpr(
        *df.columns,
        f"pmod(hash(id), coalesce({salt_col}s, 1)) AS {salt_col}",
        f"explode(sequence(0, coalesce({other_salt_col}s, 1) - 1)) AS {other_salt_col}",
    )
    # Both sides may derive from the same DataFrame; re-alias the columns to avoid self-join ambiguity.
    return salted.toDF(*salted.columns).groupBy("cell", "shard", "lane")


def _join_replicated(
    probes: DataFrame,
    index_df: DataFrame,
    skewed_cells: DataFrame,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    def apply_kernel(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        return (
            kernel(query_rows, index_rows)
            if len(query_rows) and len(index_rows)
            else pa.table({})
        )

    query_blocks = _blocks(probes, skewed_cells, "lane", "shard")
    index_blocks = _blocks(index_df, skewed_cells, "shard", "lane")
    return query_blocks.cogroup(index_blocks).applyInArrow(apply_kernel, schema)


def _serialize_block(rows: pa.Table) -> pa.Table:
    rows = rows.drop_columns("block")
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows)
    return pa.table({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_block(block: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _materialize_blocks(df: DataFrame, num_blocks: int) -> DataFrame:
    """Materialize each ``block`` as one serialized row in its own partition. Block ids must be below ``num_blocks``."""
    return materialize(
        df.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(_serialize_block, "rows binary")
    )


class CellIndex:
    """Index of materialized ``rows`` with ``id`` and ``cell`` columns. Its blocks are built once and reused across joins."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._by_limit: dict[int, DataFrame] = {}

    def stored(
        self, cell_stats: DataFrame, num_shards: int, max_residents: int
    ) -> DataFrame:
        if max_residents not in self._by_limit:
            offsets = cell_stats.select(
                "cell",
                "shards",
                F.sum("shards").over(Window.orderBy("cell")).alias("so_far"),
            )
            block_expr = "int(so_far - shards + pmod(hash(id), shards)) AS block"
            with_block_ids = self.rows.join(F.broadcast(offsets), "cell").selectExpr(
                *self.rows.columns, block_expr
            )
            self._by_limit[max_residents] = _materialize_blocks(
                with_block_ids, num_shards
            )
        return self._by_limit[max_residents]


def _get_cell_queries(queries: pa.Table, cell: pa.Scalar) -> pa.Table:
    """Return the queries that probe a cell, replacing ``cells`` with that ``cell`` and its list position, ``turn``."""
    cell_lists = queries["cells"].combine_chunks()
    positions = np.flatnonzero(cell_lists.flatten().to_numpy() == cell.as_py())
    rows = cell_lists.value_parent_indices().to_numpy()[positions]
    probe_ranks = pa.array(positions - cell_lists.offsets.to_numpy()[rows], pa.int32())
    matched = queries.drop_columns("cells").take(rows)
    return matched.append_column("turn", probe_ranks).append_column(
        "cell", pa.repeat(cell, len(rows))
    )


def _join_materialized(
    query_blocks: DataFrame, index_blocks: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_block, index_block in zip(batch["lane"], batch["shard"]):
                index_rows = _deserialize_block(index_block)
                if len(
                    query_rows := _get_cell_queries(
                        _deserialize_block(query_block), index_rows["cell"][0]
                    )
                ):
                    yield from kernel(query_rows, index_rows).to_batches()

    # The Cartesian join pairs the existing partitions without a shuffle or broadcast.
    return (
        query_blocks.toDF("lane")
        .crossJoin(index_blocks.toDF("shard").hint("shuffle_replicate_nl"))
        .mapInArrow(apply_kernel, schema)
    )


def meet(
    queries: DataFrame,
    index: DataFrame | CellIndex,
    kernel: Kernel,
    schema: str,
    max_residents: int | None = None,
    max_visitors: float = math.inf,
) -> DataFrame:
    """Apply ``kernel(query_rows, index_rows)`` to every block and return the combined output.

    Queries have an ``id`` and the ``cells`` to probe; index rows must be materialized and have an ``id`` and a
    ``cell``. Each query is paired with every index row in its cells exactly once, regardless of skew. Query rows
    passed to the kernel include ``turn``, the 0-based position of the cell in their ``cells`` list.
    """
    cell_index = index if isinstance(index, CellIndex) else CellIndex(index)
    max_residents = max_residents or MAX_RESIDENTS
    queries = materialize(queries.filter("size(cells) > 0"))
    max_visitors = min(max_visitors, MAX_VISITORS)
    num_queries, num_probes = queries.selectExpr(
        "count(*)", "coalesce(sum(size(cells)), 0)"
    ).first()
    num_tasks = _BLOCKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    probes_per_block = min(max(num_probes // num_tasks, _MIN_QUERIES), max_visitors)
    probes = queries.selectExpr("* EXCEPT (cells)", "posexplode(cells) AS (turn, cell)")
    cell_stats = materialize(
        _compute_cell_stats(probes, cell_index.rows, max_residents)
    )
    cell_stats = cell_stats.withColumn(
        "lanes", F.expr(f"ceil(visits / {probes_per_block:d})")
    )
    totals = cell_stats.selectExpr(
        "count(*) AS cells",
        "sum(residents) AS residents",
        "sum(shards) AS shards",
        "max(residents / shards) AS largest_shard",
        "sum(visits * shards + residents * greatest(lanes, 1)) AS copies",
    ).first()
    can_broadcast = totals.cells <= MAX_BROADCAST_ROWS

    if num_queries and totals.cells and can_broadcast:
        target_query_blocks = min(num_tasks / totals.shards, num_queries / _MIN_QUERIES)
        num_query_blocks = math.ceil(
            max(target_query_blocks, num_queries / max_visitors)
        )
        rows_read = num_queries * totals.shards + totals.residents * num_query_blocks
        block_bytes = (
            max(totals.largest_shard, num_queries / num_query_blocks)
            * queries.drop("cells").limit(1).toArrow().nbytes
        )
        if (
            rows_read <= _READS_PER_COPY * totals.copies
            and block_bytes <= MAX_STORED_BYTES
        ):
            query_blocks = _materialize_blocks(
                queries.withColumn(
                    "block", F.expr(f"pmod(hash(id), {num_query_blocks:d})")
                ),
                num_query_blocks,
            )
            return _join_materialized(
                query_blocks,
                cell_index.stored(cell_stats, totals.shards, max_residents),
                kernel,
                schema,
            )

    skewed_cells = cell_stats.filter("shards * lanes > 1").select(
        "cell", "shards", "lanes"
    )
    return _join_replicated(
        probes,
        cell_index.rows,
        F.broadcast(skewed_cells) if can_broadcast else skewed_cells,
        kernel,
        schema,
    )
