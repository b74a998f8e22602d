"""Tests for the output files, reruns and restarts of the region extract, study dataset and end-to-end jobs."""

import pytest

from starlode.plans import end_to_end
from starlode.plans.features import review_features
from starlode.plans.phrases import rating_phrase_report
from starlode.plans.region import region_extract
from starlode.plans.study import study_merged_dataset, study_preprocess
from starlode.sources.sinks import run_stage
from tests.builders import read_table, write_tables
from tests.support import assert_same_rows, read_csv, read_json_lines, run_job_sql


def _list_part_files(directory):
    return sorted(directory.rglob("part-*"))


def test_job_rejects_same_input_and_output_path(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        region_extract(spark, write_tables(tmp_path), f"{tmp_path}/")


def test_stage_is_reused_only_if_completed_with_same_settings(spark, tmp_path):
    calls = []

    def interrupt():
        raise InterruptedError

    for setting in (1, 1, 2):
        run_stage(spark, str(tmp_path), {"x": setting}, lambda: calls.append(setting))
    with pytest.raises(InterruptedError):
        run_stage(spark, str(tmp_path), {"x": 3}, interrupt)
    run_stage(spark, str(tmp_path), {"x": 2}, lambda: calls.append(2))
    assert calls == [1, 2, 2]


@pytest.fixture(scope="module")
def study_as_raw_tables(small_dir, tmp_path_factory):
    """Build the study dataset from the reference SQL and write it with the raw table schemas."""
    reviews = run_job_sql("study_reviews", small_dir)
    active_user_ids = {row["user_id"] for row in reviews}
    return write_tables(
        tmp_path_factory.mktemp("study"),
        reviews=reviews,
        businesses=run_job_sql("study_businesses", small_dir),
        reviewers=[
            row
            for row in read_table(small_dir, "reviewers")
            if row["user_id"] in active_user_ids
        ],
        checkins=[
            row | {"date": ", ".join(row["dates"])}
            for row in run_job_sql("study_checkins", small_dir)
        ],
        tips=read_table(small_dir, "tips"),
    )


def test_saved_study_dataset_is_valid_feature_job_input(
    spark, small_dir, study_as_raw_tables, tmp_path
):
    study_dir = str(tmp_path / "study")
    study_preprocess(spark, small_dir, study_dir, min_reviews=5)
    reviews_df = study_preprocess(spark, small_dir, study_dir)

    assert_same_rows(
        read_json_lines(f"{study_dir}/checkins.jsonl"),
        run_job_sql("study_checkins", small_dir),
    )
    assert_same_rows(
        read_json_lines(f"{study_dir}/tip_summaries.jsonl"),
        run_job_sql("study_tip_summary", small_dir),
    )
    for name in ("businesses", "reviewers"):
        assert_same_rows(
            read_json_lines(f"{study_dir}/{name}.jsonl"),
            read_table(study_as_raw_tables, name),
        )
    assert {"output": "reviews", "rows_kept": str(reviews_df.count())} in read_csv(
        f"{study_dir}/reports/study_rows.csv"
    )
    assert_same_rows(
        review_features(spark, study_dir),
        run_job_sql("review_features", study_as_raw_tables),
    )
    assert_same_rows(study_preprocess(spark, study_dir), reviews_df)


def test_merged_file_contains_all_columns(spark, tiny_dir, tmp_path):
    merged_df = study_merged_dataset(spark, tiny_dir, str(tmp_path), min_reviews=3)
    saved_rows = read_json_lines(tmp_path / "merged.jsonl")
    assert len(saved_rows) == merged_df.count()
    report = read_csv(tmp_path / "reports/merged_missing_values.csv")
    null_counts = {row["column_name"]: int(row["missing"]) for row in report}
    assert null_counts == {
        name: sum(row[name] is None for row in saved_rows) for name in saved_rows[0]
    }
    assert {"funny", "hours", "attributes", "state"} < set(null_counts)


def test_end_to_end_job_resumes_after_interruption(
    spark, small_dir, study_as_raw_tables, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "save_rules", interrupt)
        end_to_end.study_end_to_end_rules(spark, small_dir, str(tmp_path))
    completed_files = _list_part_files(tmp_path / "study") + _list_part_files(
        tmp_path / "features"
    )

    rules_df = end_to_end.study_end_to_end_rules(spark, small_dir, str(tmp_path))

    assert (
        _list_part_files(tmp_path / "study") + _list_part_files(tmp_path / "features")
        == completed_files
    )
    reference_dir = write_tables(
        tmp_path / "expected",
        reviews=run_job_sql("review_features", study_as_raw_tables),
        businesses=read_table(study_as_raw_tables, "businesses"),
    )
    assert_same_rows(
        rules_df,
        [
            {c: row[c] for c in rules_df.columns}
            for row in run_job_sql("category_rules", reference_dir)
        ],
    )
    assert (
        len(read_csv(tmp_path / "patterns/category_rules_helpful.csv"))
        == rules_df.filter("label = 1").count()
        > 0
    )
