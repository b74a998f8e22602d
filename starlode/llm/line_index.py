"""Incremental index of lines shared by many documents, stored as LSM-style levelled runs of sorted line hashes.

Each run is a Parquet directory bucketed and sorted by hash, so it can be sort-merge joined without a shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.llm.tables import configured
from starlode.sources import files

# ``holders`` is the line's document count, exact only below ``min_documents``. ``keeper`` is the largest document id.
_RUN_SCHEMA = "hash binary, holders long, keeper long"
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class Run(NamedTuple):
    name: str
    level: int
    batches: int


class LineIndex:
    """A line index stored in ``folder``. The first batch creates the index and fixes its settings.

    Each batch adds a run to level 0. Once that has ``fanout`` runs they are compacted into level 1, and every deeper
    level holds one run of up to ``fanout`` times as many batches as the previous level. A batch is committed only
    when a new manifest lists it, so a failed batch can be retried. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        min_documents: int = 3,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = files.qualify_path(spark, str(folder))
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        state = self._last_manifest() or {
            "settings": [min_documents, fanout, buckets],
            "batches": [],
            "runs": [],
        }
        self.min_documents, self.fanout, self.buckets = state["settings"]
        self.batches: list[str] = state["batches"]
        self.runs = [Run(*run) for run in state["runs"]]

    def add(self, batch_name: str, lines_df: DataFrame) -> None:
        """Index the lines (``hash``, ``row_id``) of new documents. Adding an already committed batch is a no-op.

        A line is omitted from the new run if an existing run already records it in at least ``min_documents``
        documents, one of them with a larger id, since it cannot affect the result.
        """
        if batch_name in self.batches:
            return
        new_df = lines_df.groupBy("hash").agg(
            F.countDistinct("row_id").alias("holders"), F.max("row_id").alias("keeper")
        )
        new_df = new_df.repartition(self.buckets, "hash").alias("fresh")
        for run in self.runs:
            frequent_df = (
                self._read(run)
                .filter(F.col("holders") >= self.min_documents)
                .alias("settled")
                .hint("merge")
            )
            new_df = new_df.join(
                frequent_df,
                F.expr("fresh.hash = settled.hash AND fresh.keeper <= settled.keeper"),
                "anti",
            )
        runs = self._compacted([*self.runs, self._write(new_df, 0, 1)])
        state = {
            "settings": [self.min_documents, self.fanout, self.buckets],
            "batches": [*self.batches, batch_name],
        }
        manifest_path = f"{self._folder}/manifests/{len(self.batches):09d}.json"
        files.write_text_file(
            self._spark, manifest_path, json.dumps({**state, "runs": runs}) + "\n"
        )
        self.batches, self.runs = state["batches"], runs

    def frequent(self) -> DataFrame:
        """Return the ``hash`` and ``keeper`` of every line found in at least ``min_documents`` documents so far."""
        return (
            self._merged(self.runs)
            .filter(F.col("holders") >= self.min_documents)
            .drop("holders")
        )

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced runs, which the caller can delete once no reader needs them."""
        stale_names = set(files.list_folder(self._spark, f"{self._folder}/runs")) - {
            run.name for run in self.runs
        }
        return [f"{self._folder}/runs/{name}" for name in sorted(stale_names)]

    def _last_manifest(self) -> dict | None:
        for name in sorted(
            files.list_folder(self._spark, f"{self._folder}/manifests"), reverse=True
        ):
            text = files.read_text_file(self._spark, f"{self._folder}/manifests/{name}")
            if text.endswith("\n"):
                return json.loads(text)
        return None

    def _compacted(self, runs: list[Run]) -> list[Run]:
        level = 0
        while sum(run.batches for run in runs if run.level <= level) >= self.fanout ** (
            level + 1
        ):
            level += 1
        if not level:
            return runs
        runs_to_merge = [run for run in runs if run.level <= level]
        merged_run = self._write(
            self._merged(runs_to_merge),
            level,
            sum(run.batches for run in runs_to_merge),
        )
        return [*(run for run in runs if run.level > level), merged_run]

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        """Merge runs into one row per hash.

        Uses joins because Spark 4.1 plans a union of bucketed scans as bucketed but does not execute it that way.
        """

        def merge(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
            joined_df = left_df.join(
                right_df.toDF("hash", "more", "rival").hint("merge"), "hash", "full"
            )
            doc_count_expr = "coalesce(holders, 0) + coalesce(more, 0) AS holders"
            return joined_df.selectExpr(
                "hash", doc_count_expr, "greatest(keeper, rival) AS keeper"
            )

        if not runs:
            return self._spark.range(0).selectExpr(
                "X'' AS hash", "id AS holders", "id AS keeper"
            )
        return reduce(merge, map(self._read, runs))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The tables are external, so dropping them keeps the files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, df: DataFrame, level: int, n_batches: int) -> Run:
        run = Run(uuid.uuid4().hex, level, n_batches)
        writer = df.write.bucketBy(self.buckets, "hash").sortBy("hash")
        with self._table_name() as table, configured(
            self._spark, _BUCKET_ORDERING_CONF
        ):
            writer.saveAsTable(table, "parquet", path=f"{self._folder}/runs/{run.name}")
        return run

    def _read(self, run: Run) -> DataFrame:
        bucket_spec = (
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {self.buckets:d} BUCKETS"
        )
        with self._table_name() as table:
            ddl = f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION :path"
            self._spark.sql(ddl, {"path": f"{self._folder}/runs/{run.name}"})
            return self._spark.table(table)
