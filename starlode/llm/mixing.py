"""Temperature mixing: flatten the sources' token shares, and draw each source's budget from permuted blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starlode.llm.tables import stage, unpack_row, text_or_empty
from starlode.operators.joins import broadcast_if_small, lookup_join
from starlode.operators.ranking import running_total

# One pass over the sources evaluates the midpoints of this many successive halvings at once.
_BISECTIONS_PER_PASS = 7
_PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """What a mix should be like.

    A source's weight is its token share to the power of an exponent from 0 to 1, normalised. The exponent is the
    largest at which the weights' entropy reaches ``target_entropy``, as a share of that of equal weights. It goes no
    lower than the point at which a source would be read more than ``max_epochs`` times. ``budget`` is the number of
    tokens to draw, by default as many as the corpus has. Documents are permuted in blocks of about ``block_tokens``.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 42


def _evaluate_exponents(
    sources: DataFrame, exponents: Sequence[float], budget: int
) -> list[Row]:
    """For each exponent in order: the sum of the powers, the weights' relative entropy, and the most epochs."""
    powers = sources.select(
        "tokens", F.explode(F.lit(list(exponents))).alias("exponent")
    )
    power = F.pow("tokens", "exponent")
    entropy = F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)
    measures = powers.groupBy("exponent").agg(
        F.sum(power).alias("total"),
        F.coalesce(F.try_divide(entropy, F.log(F.count("*"))), F.lit(1.0)).alias(
            "entropy"
        ),
        (F.max(power / F.col("tokens")) * budget / F.sum(power)).alias("epochs"),
    )
    return sorted(measures.collect())


def _bisect_exponent(sources: DataFrame, mixture: MixtureConfig, budget: int) -> Row:
    """Entropy and epochs both fall as the exponent rises, so the first limit that is met can be bracketed."""
    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        tried = _evaluate_exponents(
            sources,
            [low + (high - low) * step / steps for step in range(steps + 1)],
            budget,
        )
        flat_enough = [
            row.entropy >= mixture.target_entropy or row.epochs > mixture.max_epochs
            for row in tried
        ]
        if flat_enough[-1]:
            return tried[-1]
        place = flat_enough.index(False, 1)
        below, above = tried[place - 1], tried[place]
        low, high = below.exponent, above.exponent
    return above if below.epochs > mixture.max_epochs else below


def _tickets(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None
) -> DataFrame:
    """Each document with its lot and its tokens. In an array, a null source joins like any other."""
    count = F.regexp_count(text_or_empty(), F.lit(r"\S+")) if tokens is None else tokens
    return docs.select(
        F.array("source").alias("origin"),
        F.xxhash64(F.lit(mixture.seed), "doc_id", text_or_empty()).alias("lot"),
        F.greatest(count.cast("long"), F.lit(0)).alias("n_tokens"),
        F.struct("*").alias("row"),
    )


def _block_order(epoch: str) -> Column:
    """Where a document's block stands in an epoch's permutation of its source's blocks."""
    return F.xxhash64("origin", F.col(epoch).cast("long"), F.pmod("lot", "blocks"))


def _compute_source_weights(tickets: DataFrame, mixture: MixtureConfig) -> DataFrame:
    sources = stage(
        tickets.groupBy("origin")
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0"),
        "sources",
    )
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = total if mixture.budget is None else mixture.budget
    if total and budget > mixture.max_epochs * total:
        raise ValueError(
            f"{budget} tokens need more than {mixture.max_epochs} epochs of a corpus of {total}."
        )
    chosen = (
        _bisect_exponent(sources, mixture, budget)
        if total
        else Row(exponent=1.0, total=math.inf)
    )
    weight = F.pow("tokens", chosen.exponent) / chosen.total
    quota = F.least(
        F.round(weight * budget), F.col("tokens") * mixture.max_epochs
    ).cast("long")
    weighted = sources.withColumns(
        {"exponent": F.lit(chosen.exponent), "weight": weight, "quota": quota}
    )
    return weighted.selectExpr(
        "*",
        f"ceil(tokens / {mixture.block_tokens:d}) AS blocks",
        "quota DIV tokens AS whole_epochs",
        "quota % tokens AS remainder",
    )


def plan_mixture(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """One row per source with tokens: its ``weight``, its ``quota`` of tokens, and where its last epoch ends.

    The quota is a number of whole epochs and a remainder. The remainder takes blocks in the next epoch's order,
    and the block that would exceed it is cut before a document. Only that block is looked at row by row.
    """
    tickets = stage(_tickets(docs, mixture, tokens).drop("row"), "tickets")
    sources = broadcast_if_small(_compute_source_weights(tickets, mixture))
    placed = lookup_join(tickets, sources, "origin").withColumn(
        "block", _block_order("whole_epochs")
    )
    straddles = F.expr("reached > remainder AND reached - size <= remainder")

    blocks = stage(
        placed.groupBy("origin", "remainder", "block").agg(
            F.sum("n_tokens").alias("size")
        ),
        "blocks",
    )
    last_blocks = running_total(
        blocks, ["origin"], ["block"], "size", "reached"
    ).filter(straddles)
    last_blocks = broadcast_if_small(
        last_blocks.selectExpr("origin", "block", "reached - size AS before")
    )

    inside = lookup_join(placed, last_blocks, ["origin", "block"])
    lots = inside.groupBy("origin", "remainder", "block", "before", "lot").agg(
        F.sum("n_tokens").alias("size")
    )
    reached = F.col("before") + F.sum("size").over(
        Window.partitionBy("origin").orderBy("lot")
    )
    ends = (
        lots.withColumn("reached", reached)
        .filter(straddles)
        .select("origin", F.struct("block", "lot").alias("end"))
    )
    return ends.join(sources, "origin").withColumn("source", F.col("origin")[0])


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """One row per drawn document and ``epoch``, with its ``n_tokens``, its source's ``weight`` and a ``position``.

    A source never exceeds its quota, and misses it by less than one document. Reading by ``position`` (0 to 1)
    visits each source's blocks in a fresh order per epoch, and keeps the mix steady throughout. Texts are not
    shuffled unless the sources are too many to broadcast.

    ``tokens`` counts a document's tokens, by default its white-space separated words. Documents without any are not
    drawn. A null source is a source of its own. Rows equal in id and text all count, and are drawn or left together.
    """
    planned = lookup_join(
        _tickets(docs, mixture, tokens),
        broadcast_if_small(plan_mixture(docs, mixture, tokens)),
        "origin",
    )
    in_last_epoch = F.struct(
        _block_order("whole_epochs").alias("block"), "lot"
    ) < F.col("end")
    draws = F.col("whole_epochs") + in_last_epoch.cast("long")
    epochs = F.when(
        (draws > 0) & (F.col("n_tokens") > 0),
        F.sequence(F.lit(0), (draws - 1).cast("int")),
    )
    drawn = planned.withColumn("epoch", F.explode(epochs))
    progress = F.col("epoch") + 0.5 + _block_order("epoch") / 2.0**64
    results = {name: F.col(name) for name in ("epoch", "n_tokens", "weight")}
    return unpack_row(
        drawn,
        {
            **results,
            "position": F.least(
                progress * F.col("tokens") / F.col("quota"), F.lit(1.0)
            ),
        },
    )
