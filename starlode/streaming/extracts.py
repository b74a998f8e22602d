"""Incrementally updated extracts of the review table."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.operators.joins import lookup_join
from starlode.plans.region import CITY, STATE, filter_businesses_by_region
from starlode.session import materialize
from starlode.sources import files
from starlode.sources.dataset import Dataset, read_file
from starlode.sources.export_lines import STATUS_OK, parse_lines
from starlode.sources.schemas import REVIEWS
from starlode.sources.sinks import write_json_lines
from starlode.streaming.keyed_table import KeyedTable
from starlode.streaming.runner import FILES_PER_BATCH, catch_up, stream_folder

log = logging.getLogger(__name__)


def _report_totals(
    spark: SparkSession, folder: str, batch_id: int, **counts: int
) -> None:
    """Write and log running totals. They build on the previous batch's totals, so replays are not double-counted."""
    previous_totals = json.loads(
        files.read_text_file(spark, f"{folder}/reports/totals_{batch_id - 1}.json")
        or "{}"
    )
    totals_json = json.dumps(
        {name: previous_totals.get(name, 0) + count for name, count in counts.items()}
    )
    files.write_text_file(
        spark, f"{folder}/reports/totals_{batch_id}.json", totals_json
    )
    log.info("After batch %d: %s", batch_id, totals_json)


def stream_region_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    state: str = STATE,
    city: str = CITY,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append a region's reviews, unchanged, to a JSON Lines directory and report the total rows read and kept.

    Each micro-batch overwrites its own partition directory, so replays do not create duplicates.
    """
    folder = stream_folder(
        spark, output_dir, data_dir, "region_reviews", state=state, city=city
    )
    dataset = Dataset(spark, data_dir)
    path = f"{folder}/reviews.jsonl"
    businesses = filter_businesses_by_region(dataset["businesses"], state, city)

    def write_batch(reviews: DataFrame, batch_id: int) -> None:
        batch_dir = f"{path}/batch={batch_id}"
        write_json_lines(
            lookup_join(reviews, businesses, "business_id", "semi").selectExpr(
                *REVIEWS.names
            ),
            batch_dir,
        )
        _report_totals(
            spark,
            folder,
            batch_id,
            rows_read=reviews.count(),
            rows_kept=spark.read.text(batch_dir).count(),
        )

    files.make_folder(spark, path)
    catch_up(
        dataset.stream("reviews", files_per_batch).writeStream.foreachBatch(
            write_batch
        ),
        folder,
    )
    return read_file(spark, path, REVIEWS)


def stream_review_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert reviews from the nightly exports into a copy of the review table.

    Keeps the latest record per review by ``exported_at``, then highest ``line_id``, regardless of arrival order.
    Invalid lines are written to ``quarantine.parquet``. ``line_id`` is null for reviews that were never updated.
    Lines are read from the ``dump_lines`` table in ``export_dir``, which defaults to ``data_dir``.
    """
    folder = stream_folder(
        spark, output_dir, data_dir, "review_upsert", exports=export_dir
    )
    dataset = Dataset(spark, data_dir)
    base_df = dataset["reviews"].selectExpr(
        "*", "bigint(NULL) AS line_id", "CAST(NULL AS timestamp_ltz) AS exported_at"
    )
    latest_expr = "max_by(struct(*), (exported_at, line_id))"
    target = KeyedTable(spark, folder, base_df.schema, ["review_id"], latest_expr)
    target.start_from(base_df)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_lines(lines, "reviews").drop("written"))
        invalid_df = parsed_df.filter(F.col("status") != STATUS_OK).drop("record")
        invalid_df.write.parquet(
            f"{folder}/quarantine.parquet/batch={batch_id}", mode="overwrite"
        )
        valid_df = parsed_df.filter(F.col("status") == STATUS_OK).select(
            "record.*", "line_id", "exported_at"
        )
        target.upsert(
            valid_df.groupBy("review_id")
            .agg(F.expr(f"{latest_expr} AS winner"))
            .select("winner.*"),
            batch_id,
        )

    stream_df = (
        Dataset(spark, export_dir or data_dir)
        .stream("dump_lines", files_per_batch)
        .filter("entity = 'reviews'")
    )
    catch_up(stream_df.writeStream.foreachBatch(upsert_batch), folder)
    return target.read().drop("exported_at")
