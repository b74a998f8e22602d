"""Test WARC round trips and record recovery from deliberately corrupted archives."""

import gzip
from collections import Counter

import pytest

from starlode.llm.warc import (
    get_captures,
    get_corrupt_segments,
    read_archives,
    write_archives,
)
from starlode.llm.warc_records import (
    serialize_record,
    gzip_member,
    scan_archive,
    sha1_base32,
)
from starlode.session import materialize, create_small_dataframe
from tests.llm.corpora import collect_row_counts, prose


def _make_pages_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS text", "2 AS hash")


def _make_warc_record(record_id, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize_record(headers, block or prose(record_id, 20).encode())


def _numbers(segments):
    return [
        int(segment.record.fields["warc-record-id"]) if segment.record else None
        for segment in segments
    ]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    long_html = prose("long", 100_000)
    embedded_warc = "é\0\r\n\r\n" + _make_warc_record(1).decode()
    rows = [
        (page_id, f"http://a.example/{page_id}", "<p>same</p>")
        for page_id in (None, *range(10, 40))
    ]
    rows += [
        (2, None, None),
        (1, "", ""),
        (3, "http://b.example/\r\nPage-ID: 7", embedded_warc),
        *[(4, "u", long_html)] * 2,
    ]
    write_archives(
        _make_pages_df(spark, rows), str(tmp_path / "warc"), records_per_file=8
    )

    def make_expected_capture(page_id, html, original_id):
        payload = (html or "").encode()
        stored_values = (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", original_id, b"")
        )
        return page_id, len(payload), sha1_base32(payload), *stored_values

    original_id_by_html = {"<p>same</p>": 10, "": 1, embedded_warc: 3, long_html: 4}
    segments_df = materialize(read_archives(spark, str(tmp_path / "warc")))
    expected = Counter(
        make_expected_capture(page_id, html, original_id_by_html[html or ""])
        for page_id, _, html in rows
    )
    assert collect_row_counts(get_captures(segments_df).drop("url"), "*") == expected
    headers = [row.fields for row in segments_df.collect()]
    assert {header.get("warc-refers-to") for header in headers} - {
        header["warc-record-id"] for header in headers
    } == {None}
    for part_path in (tmp_path / "warc").glob("part-*"):
        assert gzip.decompress(part_path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "é"), (2, "u", "é"), (3, "u", "a"), (4, "u", "a")]
    write_archives(
        _make_pages_df(spark, rows), str(tmp_path / "warc"), min_revisit_bytes=2
    )
    captures = (
        get_captures(read_archives(spark, str(tmp_path / "warc")))
        .orderBy("page_id")
        .collect()
    )
    assert [row.refers_to for row in captures] == [None, 1, None, None]
    assert sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize(
    "pack", [bytes, lambda record: gzip_member(record, 6)], ids=["plain", "gzip"]
)
def test_truncated_record_does_not_affect_adjacent_records(pack):
    first, second, third = (
        pack(_make_warc_record(record_id)) for record_id in (1, 2, 3)
    )
    for length in range(1, len(second)):
        segments = list(scan_archive(first + second[:length] + third))
        assert _numbers(segments) == [1, None, 3]
        assert segments[1][:2] == (len(first), length)


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date:", b"WARC-Date ", "malformed header"),
        (b"Length: ", b"Length: -", "malformed length"),
        (b"Length: ", b"Length: 9", "block does not end at its length"),
        (b"payload", b"paYload", "block digest mismatch"),
    ],
)
def test_validation_reports_failure_reason(old, new, problem):
    corrupt_segment, valid_segment = scan_archive(
        _make_warc_record(1, b"payload").replace(old, new) + _make_warc_record(2)
    )
    assert (corrupt_segment.problem, _numbers([valid_segment])) == (problem, [2])


def test_corrupt_segments_are_quarantined_with_raw_bytes(spark, tmp_path):
    members = [gzip_member(_make_warc_record(record_id), 6) for record_id in range(3)]
    bad_crc_member = members[1][:-8] + bytes(4) + members[1][-4:]
    trailing_garbage = b"\x1f\x8b\x08 WARC/1.1\r\n noise"
    (tmp_path / "damaged.warc.gz").write_bytes(
        members[0] + bad_crc_member + members[2] + trailing_garbage
    )
    segments_df = read_archives(spark, str(tmp_path))
    assert [
        row.body
        for row in get_corrupt_segments(segments_df).orderBy("offset").collect()
    ] == [bad_crc_member, trailing_garbage]
    assert segments_df.filter("problem IS NULL").count() == 2


def test_empty_input_returns_no_captures(spark, tmp_path):
    write_archives(_make_pages_df(spark, []), str(tmp_path / "warc"))
    assert get_captures(read_archives(spark, str(tmp_path / "warc"))).collect() == []
