"""Mixing of data sources according to target weights.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder,
the source's documents are ordered by hash, a running sum of their word counts is computed over range
partitions, and a cutoff is set at the exact word that exhausts the budget. Only ids and sizes are sorted;
each document's allocation is then derived from its source's cutoff.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from evenkeel.functions.expressions import column, first_match, named_struct
from evenkeel.llm.words import NOT_SPACE, SPACE
from evenkeel.operators.frames import unique_column_name
from evenkeel.operators.lookup import Lookup
from evenkeel.operators.running import add_row_numbers, add_running_sums
from evenkeel.session import materialize


@dataclass(frozen=True)
class Mixture:
    """Configuration of a data mixture.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence is assigned round-robin
    to the sources in the data, in code point order with nulls last. The total budget is ``scale`` times
    the input word count. Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and no weight, scale or number of epochs may be negative"
            )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, source ``target`` and number of words ``taken``.

    The words taken from a source sum to its rounded target. Null is treated as a regular source; a null
    or empty text has size 0. Rows with the same source, id and size get equal allocations, so a cutoff
    among them undershoots the target by less than one word per row. The result is independent of partitioning.
    """
    sizes = materialize(docs.select(*_build_ordering_columns(mixture)), "sizes")
    return (
        _compute_cutoffs(sizes, mixture)
        .join_to(sizes, ["source"])
        .select(
            col("place.id").alias(mixture.id_column),
            col("source.name").alias(mixture.source_column),
            "place.size",
            "source_size",
            "target",
            _count_words_taken().alias("taken"),
        )
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    epoch_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row once per epoch that takes words from it.

    The text at a source's cutoff is truncated after the last word taken, and ``length_column``, if set, is updated
    to its new length. Rows without words are dropped. ``epoch_column``, if set, holds the zero-based epoch.
    """
    cutoffs = _compute_cutoffs(
        materialize(docs.select(*_build_ordering_columns(mixture)), "sizes"), mixture
    )
    size = col("place.size")
    epoch = unique_column_name(docs, "epoch")
    word_limit = unique_column_name(docs, "words")
    with_cutoffs = cutoffs.join_to(
        docs.select(*_build_ordering_columns(mixture), struct("*").alias("row")),
        ["source"],
    )
    epochs = when(
        col("taken") > 0, sequence(lit(0), expr("(taken - 1) div place.size"))
    )
    exploded = with_cutoffs.withColumn("taken", _count_words_taken()).withColumn(
        epoch, explode(epochs)
    )
    remaining = col("taken") - col(epoch) * size
    mixed = exploded.select(
        "row.*", epoch, when(remaining < size, remaining).cast("int").alias(word_limit)
    )

    is_truncated = col(word_limit).isNotNull()
    text = column(mixture.text_column)
    truncated_text = concat_ws(
        "", F.slice(split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, col(word_limit))
    )
    updates = {mixture.text_column: when(is_truncated, truncated_text).otherwise(text)}
    if length_column:
        updates[length_column] = when(is_truncated, length(truncated_text)).otherwise(
            column(length_column)
        )
    if epoch_column:
        updates[epoch_column] = col(epoch)
    return mixed.withColumns(updates).drop(epoch, word_limit)


def _build_ordering_columns(mixture: Mixture) -> list[Column]:
    """Build ``source``, a null-safe join key that sorts nulls last, and ``place``, the sort key within a source."""
    name = column(mixture.source_column).cast("string")
    doc_id = column(mixture.id_column)
    n_words = regexp_count(
        coalesce(column(mixture.text_column), lit("")), lit(f"{NOT_SPACE}+")
    )
    sort_key = named_struct(
        draw=xxhash64(lit(mixture.seed), doc_id), id=doc_id, size=n_words.cast("long")
    )
    return [
        named_struct(is_null=name.isNull(), name=name).alias("source"),
        sort_key.alias("place"),
    ]


def _count_words_taken() -> Column:
    sort_key, cutoff = col("place"), col("cut")
    partial_epoch = (
        when(sort_key < cutoff, sort_key["size"])
        .when(sort_key == cutoff, col("cut_words"))
        .otherwise(0)
    )
    return col("epochs") * sort_key["size"] + partial_epoch


def _compute_cutoffs(sizes: DataFrame, mixture: Mixture) -> Lookup:
    """Compute each source's full ``epochs``, cutoff sort key (``cut``) and words taken at that key (``cut_words``)."""
    key_counts = materialize(
        sizes.groupBy("source", "place").agg(count("*").alias("copies")), "units"
    )
    n_words = col("copies") * col("place.size")
    targets = _add_target_sizes(
        key_counts.groupBy("source").agg(F.sum(n_words).alias("source_size")), mixture
    )
    budget = "bigint(round(target))"
    divisor = "greatest(source_size, 1)"
    budgets = Lookup.of(
        targets.selectExpr(
            "*", f"{budget} div {divisor} AS epochs", f"{budget} % {divisor} AS rest"
        )
    )

    running_sums = add_running_sums(
        key_counts, ["source"], ["place"], {"through": n_words}
    )
    if not budgets.is_small:
        running_sums = materialize(running_sums, "sums")
    joined = budgets.join_to(running_sums, ["source"]).withColumn(
        "room", col("rest") - col("through") + n_words
    )
    cutoffs = joined.filter((col("room") >= 0) & (col("room") < n_words))
    cutoffs = cutoffs.selectExpr(
        "source", "place AS cut", "room div copies AS cut_words"
    )
    return Lookup.of(budgets.rows.join(cutoffs, "source", "left"))


def _add_target_sizes(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target`` by water-filling: the lesser of its cap and its weight times a common level.

    Sources reach their caps in order of cap-to-weight ratio. Assuming that any prefix of this order is capped
    never overestimates the level, and the correct prefix gives it exactly, so the level is the maximum over prefixes.
    """
    sources = materialize(sources, "sources")
    if isinstance(mixture.weights, Mapping):
        rules = (
            (col("source.name").eqNullSafe(name), float(weight))
            for name, weight in mixture.weights.items()
        )
        sources = sources.withColumn("weight", zeroifnull(first_match(*rules)))
    else:
        rank_weight = lit([float(weight) for weight in mixture.weights])[
            (col("rank") - 1) % len(mixture.weights)
        ]
        sources = materialize(
            add_row_numbers(sources, [], ["source"], "rank").withColumn(
                "weight", rank_weight
            ),
            "sources",
        )
    weight = col("weight")
    cap = col("source_size") * float(mixture.max_epochs)
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()
    weighted = sources.filter(weight > 0).withColumn("reach", cap / weight)
    running_sums = add_running_sums(
        weighted, [], ["reach", "source"], {"caps": cap, "weights": weight}
    )
    remaining_words = mixture.scale * total_words - (col("caps") - cap)
    remaining_weight = greatest(total_weight - (col("weights") - weight), weight)
    level = running_sums.agg(
        zeroifnull(F.max(remaining_words / remaining_weight))
    ).first()[0]
    return sources.select(
        "source", "source_size", least(cap, weight * level).alias("target")
    )
