"""Test per-word encoding against the tokenizers library and verify that ORC token files round-trip exactly."""

import itertools
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, models

from starlode.llm import tokens
from starlode.llm.jobs import PACKING_TOKENIZER, STORAGE_TOKENIZER
from starlode.llm.token_files import FILE_SCHEMA, read_token_files, write_token_files
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    encode_with_eos,
    tokenizer,
)

FRAGMENTS = [
    *"ab Z9.,'!<|=\n\t\r\x00\x0b\x85\xa0é×Σİ̸́ 　語🙂",
    "'s",
    "  ",
    " the",
    "<|endoftext|>",
]


@cache
def _make_encoder(name):
    return tokens.Encoder(tokenizer(name).to_str(), 0)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, counts = _make_encoder(name).encode(pa.array(texts))
    expected = [encode_with_eos(name, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 2_000)
    for text in map(prose, [1, 2, 3, 4, 1]):
        assert _make_encoder(STORAGE_TOKENIZER).encode(pa.array([text]))[
            0
        ].tolist() == encode_with_eos(STORAGE_TOKENIZER, text)


def test_falls_back_to_full_text_encoding_for_cross_word_merges():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"?": 0, "e": 1, " ": 2, "e ": 3}, [("e", " ")], unk_token="?")
    )
    assert tokens.Encoder(cross_word_tokenizer.to_str(), 9).encode(pa.array(["ee e"]))[
        0
    ].tolist() == [1, 3, 1, 9]


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_rows() + [(i * 37 % 101, prose(i)) for i in range(101)]
    write_token_files(documents(spark, rows), str(tmp_path / "ids"), STORAGE_TOKENIZER)

    actual = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = sorted(
        (-1 if doc_id is None else doc_id, encode_with_eos(STORAGE_TOKENIZER, text))
        for doc_id, text in rows
    )
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids)
    assert sorted(zip(doc_ids, (row.ids for row in actual))) == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        itertools.accumulate(len(row.ids) for row in actual)
    )

    orc_files = [
        orc.ORCFile(part_path)
        for part_path in sorted((tmp_path / "ids").glob("part-*"))
    ]
    assert len(orc_files) > 1
    assert [
        ids for orc_file in orc_files for ids in orc_file.read()["ids"].to_pylist()
    ] == [row.ids for row in actual]


def _count_scanned_rows(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(
    spark, tmp_path, configured
):
    path = str(tmp_path / "ids")
    rows = [(2 * i, prose(i, 30)) for i in range(6_000)]
    write_token_files(
        documents(spark, rows), path, STORAGE_TOKENIZER, stripe_bytes=1 << 16
    )
    orc_files = [
        orc.ORCFile(part_path) for part_path in (tmp_path / "ids").glob("part-*")
    ]
    assert {
        (orc_file.row_index_stride, orc_file.file_version) for orc_file in orc_files
    } == {(1000, "0.12")}

    tokens_df = spark.read.schema(FILE_SCHEMA).orc(path)
    assert 0 < _count_scanned_rows(tokens_df.filter("doc_id = 5000")) <= 1000
    assert _count_scanned_rows(tokens_df.filter("doc_id = 5001")) == 0
    (actual,) = read_token_files(spark, path, [2, 3]).collect()
    assert (actual.doc_id, actual.start) == (
        2,
        len(encode_with_eos(STORAGE_TOKENIZER, rows[0][1])),
    )

    configured({"spark.sql.files.maxPartitionBytes": "64k"})
    assert tokens_df.selectExpr("spark_partition_id()").distinct().count() > len(
        orc_files
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"), STORAGE_TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
