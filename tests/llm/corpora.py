"""Helpers for building small test corpora. All text in these tests is synthetic."""

import os
import random
from collections import Counter
from functools import cache

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlode.session import create_small_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_id",
    "_route",
    "length",
    "hash",
    "count",
    "kept",
    "n_lines",
    "spans",
    "epoch",
    "lot",
    "a.b",
)


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(words)
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    df = create_small_dataframe(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long text, a duplicate row and a duplicate id."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, prose("long", 40_000)),
        (904, prose("twice", 100)),
        (904, prose("twice", 100)),
        (905, prose("one")),
        (905, prose("other")),
        (None, prose("nameless")),
        (None, None),
    ]


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


@cache
def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_eos(name, text):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]
