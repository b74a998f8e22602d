"""Tests for ingesting JSON export lines. The corrupt records are synthetic."""

import json
from datetime import UTC, datetime

from starlode.plans.ingest import dump_load_validation, review_json_load
from starlode.sources.dataset import Dataset
from tests.builders import (
    make_business,
    make_export_line,
    read_table,
    make_review,
    write_tables,
)
from tests.support import collect_rows

VALID_REVIEW_LINE = json.dumps(make_review("r"))


def _make_review_line(**overrides):
    return json.dumps(make_review("r") | overrides)


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    business = make_business("b", attributes={"WiFi": "no"})
    cases = [
        ("ok", "reviews", f" {VALID_REVIEW_LINE} "),
        (
            "ok",
            "reviews",
            _make_review_line(stars=5, useful=None, date=[1], extra={"x": 1}),
        ),
        ("ok", "businesses", json.dumps(business)),
        ("unknown_entity", "Reviews", None),
        *(
            ("malformed", "reviews", line)
            for line in (
                None,
                " ",
                "null",
                "[]",
                "7",
                VALID_REVIEW_LINE[:-1],
                f"[{VALID_REVIEW_LINE}]",
            )
        ),
        *(
            ("malformed", "reviews", VALID_REVIEW_LINE + suffix)
            for suffix in (
                " x",
                "]",
                VALID_REVIEW_LINE,
                f",{VALID_REVIEW_LINE}",
                ',{"_seal":1}]',
            )
        ),
        ("malformed", "reviews", VALID_REVIEW_LINE.replace('"', "'")),
        ("malformed", "reviews", _make_review_line(stars=float("nan"))),
        ("missing_id", "reviews", _make_review_line(user_id=None, stars="five")),
        ("missing_id", "checkins", '{"Business_ID": "b"}'),
        *(
            ("bad_number", "reviews", _make_review_line(useful=value))
            for value in ("1", 1.0, True, [1], 2**63)
        ),
        ("bad_number", "reviews", _make_review_line(stars="4.0")),
        ("bad_number", "businesses", json.dumps(make_business("b", is_open=2**31))),
    ]
    lines = [
        make_export_line(line_id, line, entity)
        for line_id, (_, entity, line) in enumerate(cases)
    ]
    data_dir = write_tables(tmp_path / "data", dump_lines=lines)
    output_dir = str(tmp_path / "out")

    dump_load_validation(spark, data_dir, output_dir)
    statuses = (
        dump_load_validation(spark, data_dir, output_dir).orderBy("line_id").collect()
    )

    assert [row.status for row in statuses] == [status for status, *_ in cases]
    quarantined = {
        row["line_id"]: (row["status"], row["entity"], row["line"])
        for row in read_table(output_dir, "quarantine")
    }
    assert quarantined == {
        line_id: case for line_id, case in enumerate(cases) if case[0] != "ok"
    }
    dataset = Dataset(spark, output_dir)
    assert collect_rows(dataset["businesses"]) == [
        business | {"attributes": '{"WiFi":"no"}'}
    ]
    assert (dataset["reviews"].count(), dataset["tips"].count()) == (2, 0)


def test_date_string_and_epoch_millis_parse_to_same_timestamp(spark, tmp_path):
    timestamp = datetime(2021, 3, 14, 2, 30, tzinfo=UTC)
    millis = int(timestamp.timestamp() * 1000)
    dates = [
        "2021-03-14 02:30:00",
        millis,
        millis + 7,
        str(millis),
        float(millis),
        "2021-02-30 00:00:00",
        10**18,
    ]
    lines = [
        make_export_line(line_id, _make_review_line(date=date, text={"a": 1}))
        for line_id, date in enumerate(dates)
    ]
    rows = collect_rows(
        review_json_load(spark, write_tables(tmp_path, dump_lines=lines)).orderBy(
            "line_id"
        )
    )
    assert [row["date"] for row in rows] == [
        timestamp,
        timestamp,
        timestamp.replace(microsecond=7000),
        *[None] * 4,
    ]
    assert rows[0]["text"] == '{"a":1}'
