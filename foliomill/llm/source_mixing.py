"""Mixing sources to target weights, with built-in functions only.

Words are summed per source, and each source's share of the budget gives it a repetition rate. A
document is then emitted ``floor(rate)`` times, and once more if a draw seeded by its hash falls
below the fraction of the rate. Nothing is ranked within a source, so its size is of no concern.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from foliomill.llm.columns import pack_columns, text_or_empty, word_count
from foliomill.operators.ranking import with_running_total
from foliomill.sources.scratch import broadcast_if_small, materialize

SAMPLING_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """What a mix should hold.

    ``weights`` maps sources to weights, and those it omits get none. A sequence is instead dealt
    out over and over to the sources in code point order, null last. Together they share ``budget``
    times all words, but none gets more than ``max_repeats`` times its own.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (1,)
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def source_targets(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per ``source``: its words as ``source_size``, ``weight``, ``target`` and ``rate``.

    What a source can't take is shared among the others by weight. Null is a source like any other.
    A source without words has a rate of 0.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))
    sources = materialize(_with_weights(sizes, recipe.weights))
    level = _solve_words_per_weight(sources, recipe)
    target = least(
        col("weight") * level, col("source_size") * float(recipe.max_repeats)
    )
    rate = least(zeroifnull(try_divide(target, "source_size")), lit(recipe.max_repeats))
    return sources.withColumns({"target": target, "rate": rate})


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For every row, the number of ``copies`` that the mix takes.

    It comes with ``doc_id``, ``size`` in words, the columns of ``source_targets``, and all input
    columns, whatever their names, in the struct ``row``. A null text has size 0. The draw depends
    on id, text and seed alone: reruns agree, rows without an id still draw separately, and repeated
    rows each count and draw alike. An empty table gives no rows.
    """
    bits = xxhash64(lit(recipe.seed), "doc_id", text_or_empty())
    rows = docs.select(
        "doc_id",
        col("source").alias("origin"),
        word_count().alias("size"),
        (shiftrightunsigned(bits, 64 - SAMPLING_BITS) / 2.0**SAMPLING_BITS).alias(
            "draw"
        ),
        pack_columns(docs.columns),
    )
    targets = broadcast_if_small(source_targets(docs, recipe))
    whole = floor("rate")
    extra = col("draw") < col("rate") - whole
    return (
        rows.join(targets, col("origin").eqNullSafe(col("source")))
        .withColumn("copies", whole + extra.cast("long"))
        .drop("origin", "draw")
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mixed corpus: each row of ``docs``, unchanged, as often as ``plan_mix`` says."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return plan_mix(docs, recipe).select("row", repeats).select("row.*")


def _with_weights(sizes: DataFrame, weights: Sequence | Mapping) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(share))
            for name, share in weights.items()
        ]
        return sizes.withColumn("weight", coalesce(*cases, lit(0.0)))
    placed = sizes.withColumns(
        {"place": struct(source.isNull(), source), "one": lit(1)}
    )
    turn = (col("below") % len(weights)).cast("int")
    weight = lit([float(share) for share in weights])[turn]
    ranked = with_running_total(placed, [], "place", "one")
    return ranked.select(*sizes.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, recipe: MixConfig) -> float:
    """Raise the share of a unit of weight until no further source reaches its ceiling."""
    ceiling = col("source_size") * float(recipe.max_repeats)
    level = 0.0
    while True:
        full = ceiling <= col("weight") * level
        left = F.sum("source_size") * recipe.budget - zeroifnull(
            F.sum(when(full, ceiling))
        )
        (raised,) = sources.agg(
            try_divide(left, F.sum(when(~full, col("weight"))))
        ).first()
        if raised is None or raised <= level:
            return level
        level = raised
