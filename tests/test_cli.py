import pytest

from starlode import cli
from starlode.jobs import all_jobs
from tests.builders import read_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    required_args = {
        "score_new_reviews": ["--model-dir", "model"],
        "apply_saved_rules": ["--rule-dir", "rules"],
    }
    for name in all_jobs():
        assert (
            parser.parse_args([name, "in", "out", *required_args.get(name, [])]).job
            == name
        )


def test_options_are_passed_to_job(run, tiny_dir, tmp_path):
    run(
        "tfidf_vocabulary",
        tiny_dir,
        tmp_path,
        "--min-n",
        2,
        "--max-n",
        2,
        "--max-terms",
        3,
    )
    assert [
        row["term"].count(" ")
        for row in read_table(tmp_path / "results", "tfidf_vocabulary")
    ] == [1, 1, 1]
    run("approx_reviewer_thresholds", tiny_dir, tmp_path, "--percents", 10, 90)
    assert {
        row["percent"]
        for row in read_table(tmp_path / "results", "approx_reviewer_thresholds")
    } == {10, 90}


def test_missing_table_exits_with_clear_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("top_review_cities", tmp_path / "nothing", tmp_path)
    assert "has no table businesses" in capsys.readouterr().err
