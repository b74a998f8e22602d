"""Streaming jobs must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import json
import random

import pytest
from starlode.streaming.extracts import stream_region_reviews, stream_review_upsert
from starlode.streaming.scoring import stream_helpfulness_scoring
from tests import brute_force
from tests.builders import (
    append_parquet_file,
    make_business,
    make_export_line,
    read_table,
    make_review,
    write_tables,
)
from tests.support import collect_rows


def _split_into_random_batches(rows):
    random.Random(0).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def test_region_stream_reports_totals_and_rejects_changed_settings(spark, tmp_path):
    businesses = [
        make_business("b", city="West CHICAGO", state=None),
        make_business("far"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        businesses=businesses,
        reviews=[make_review("1"), make_review("2", business_id="far")],
    )
    stream_region_reviews(spark, data_dir, str(tmp_path))
    append_parquet_file(
        data_dir, "reviews", [make_review("3", date="unknown", text=None)]
    )

    assert stream_region_reviews(spark, data_dir, str(tmp_path)).count() == 2
    totals = json.loads((tmp_path / "region_reviews/reports/totals_1.json").read_text())
    assert totals == {"rows_read": 3, "rows_kept": 2}
    with pytest.raises(ValueError, match="another output folder"):
        stream_region_reviews(spark, data_dir, str(tmp_path), state="NV")


def test_upsert_keeps_latest_record_when_older_export_arrives_late(spark, tmp_path):
    def make_review_line(line_id, day, **overrides):
        return make_export_line(
            line_id, json.dumps(make_review("r") | overrides), day=day
        )

    latest_line = make_review_line(2, 9, useful=7, date=1_000)
    data_dir = write_tables(
        tmp_path / "data",
        reviews=[make_review("r"), make_review("s")],
        dump_lines=[make_review_line(1, 9), latest_line],
    )
    append_parquet_file(
        data_dir,
        "dump_lines",
        [
            make_review_line(3, 1, useful=1),
            make_review_line(4, 20, useful="many"),
            latest_line,
        ],
    )

    merged_rows = collect_rows(
        stream_review_upsert(spark, data_dir, str(tmp_path), files_per_batch=1).orderBy(
            "review_id"
        )
    )

    assert merged_rows == [
        make_review("r", useful=7, date="1970-01-01 00:00:01", line_id=2),
        make_review("s", line_id=None),
    ]
    quarantined_rows = read_table(tmp_path / "review_upsert", "quarantine")
    assert [(row["line_id"], row["status"]) for row in quarantined_rows] == [
        (4, "bad_number")
    ]


def test_scoring_reuses_model_across_restarts(spark, small_dir, tmp_path):
    reviews = read_table(small_dir, "reviews")
    data_dir = write_tables(
        tmp_path / "data",
        reviews=reviews,
        stop_words=read_table(small_dir, "stop_words"),
    )
    scores_before = (
        stream_helpfulness_scoring(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("review_id")
    )
    holdout_scores = scores_before[~scores_before.trained & scores_before.label.notna()]
    assert brute_force.auc(holdout_scores.label, holdout_scores.probability) > 0.65

    copied_reviews = [
        row | {"review_id": f"copy {row['review_id']}", "useful": 99}
        for row in reviews[:200]
    ]
    append_parquet_file(data_dir, "reviews", copied_reviews)
    scores_after = stream_helpfulness_scoring(spark, data_dir, str(tmp_path)).toPandas()

    assert (
        len(scores_after)
        == scores_after.review_id.nunique()
        == len(reviews) + len(copied_reviews)
    )
    assert (
        scores_after.probability.tolist()
        == scores_before.probability[
            scores_after.review_id.str.removeprefix("copy ")
        ].tolist()
    )
