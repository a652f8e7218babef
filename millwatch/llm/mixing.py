"""Mix data sources according to target weights that change during training.

Training progress is a position from 0 to 1. A source's *schedule* gives its weight at evenly spaced
positions, with linear interpolation in between. The schedule's integral determines the source's
share of the word budget, and its cumulative integral gives the number of words consumed from that
source by each position. A source's documents are concatenated in a seeded random order, repeated
for each epoch, and each is assigned the position at which consumption reaches its midpoint. Sorting
by position produces the mix.

Planning shuffles only ids and sizes, and never collects a whole source into a single task.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    forall,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    raise_error,
    shiftright,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millwatch.llm.frames import (
    broadcast_if_small,
    prepare_keyed_input,
    deduplicate_by_id,
    with_offsets,
    extract_words,
)
from millwatch.session import materialized, working_tables

_SLICE_BITS = 12


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size`` (word count),
    ``source_size``, the source's ``target``, and ``taken`` (words sampled, including repeats).
    ``draws`` has one row for each time a document is sampled: ``doc_id``, ``epoch`` and
    ``position``, in training order.
    """

    documents: DataFrame
    draws: DataFrame


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources in ``docs``, sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    partitioned = sources.repartitionByRange(asc_nulls_last("source"))
    rank_columns = {
        "slice": spark_partition_id(),
        "is_null": isnull("source"),
        "one": lit(1),
    }
    rank_input = materialized(partitioned.withColumns(rank_columns))
    ranked = with_offsets(rank_input, "one", ["slice", "is_null", "source"])
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    schedule_index = (col("offset") % len(schedules)).cast("int")
    return ranked.select("source", schedule_array[schedule_index].alias("schedule"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, given one ``schedule`` per ``source``.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to
    the other sources by weight. Documents are never split, so each source meets its target to
    within half a document. Results are deterministic for a ``seed``, regardless of partitioning.

    Null is treated as a regular source. A source with no schedule or no words has a target of 0,
    and null or blank texts are never sampled. Rows with a null ``doc_id`` are dropped, and
    duplicate ids are resolved by keeping the maximum (text, source). Empty input gives an empty mix.
    """
    word_count = size(extract_words("text")).cast("long").alias("size")
    with working_tables(docs.sparkSession) as materialize:
        texts = prepare_keyed_input(docs, "doc_id", "text", "source")
        # Wrap the source in a struct to get a null-safe join key.
        doc_sizes = materialize(
            texts.select("doc_id", struct("source").alias("key"), word_count)
        )
        sources = materialize(
            doc_sizes.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(_integrate_schedules(schedules), "key", "left")
        )
        targets = materialize(_with_targets(sources, budget, max_epochs))
        sort_hash = xxhash64("doc_id", lit(seed))
        hashed_docs = doc_sizes.withColumns(
            {"lot": sort_hash, "slice": shiftright(sort_hash, 64 - _SLICE_BITS)}
        )
        doc_offsets = with_offsets(
            hashed_docs, "size", ["slice", "lot", "doc_id"], within=["key"]
        )

        midpoint = col("offset") + col("size") / 2
        epoch_midpoints = array(
            *(epoch * col("source_size") + midpoint for epoch in range(max_epochs))
        )
        sampled_midpoints = F.filter(
            epoch_midpoints, lambda x: (x < col("target")) & (col("size") > 0)
        )
        positions = transform(
            sampled_midpoints, lambda x: _inverse_schedule_cdf(x / col("target"))
        )
        columns = "doc_id", "key.source", "size", "source_size", "target"
        plan = doc_offsets.join(targets, "key").select(
            *columns, positions.alias("positions")
        )
        plan = materialized(plan)
    documents = plan.withColumn("taken", col("size") * size("positions")).drop(
        "positions"
    )
    draws = plan.select("doc_id", posexplode("positions").alias("epoch", "position"))
    return MixPlan(documents, draws.orderBy("position", "doc_id"))


def sort_in_training_order(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return one row of ``docs`` per draw, with all columns, globally sorted by position.

    Ties are broken by ``doc_id``. When the result is written, file names follow the same order.
    """
    unique_docs = deduplicate_by_id(docs, "doc_id", ["text", "source"])
    rows = unique_docs.select("doc_id", struct("*").alias("row"))
    sampled_rows = rows.join(broadcast_if_small(mix.draws), "doc_id")
    return sampled_rows.orderBy("position", "doc_id").select("row.*")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas`` (cumulative integral at each knot, unit spacing) and the mean ``weight``."""
    is_valid = forall(
        "schedule", lambda x: x.isNotNull() & (x >= 0) & (x < float("inf"))
    )
    error = raise_error("A schedule needs weights that are finite and not negative")
    validated = when(is_valid & (size("schedule") > 0), col("schedule")).otherwise(
        error
    )
    knots = when(size("schedule") == 1, concat(validated, validated)).otherwise(
        validated
    )
    num_segments = size("knots") - 1
    trapezoids = zip_with(
        F.slice("knots", 1, num_segments),
        F.slice("knots", 2, num_segments),
        lambda a, b: (a + b) / 2,
    )
    areas = aggregate(
        trapezoids,
        lit([0.0]),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )
    return (
        schedules.filter(col("schedule").isNotNull())
        .select(struct("source").alias("key"), knots.alias("knots"))
        .withColumn("areas", areas)
        .withColumn("weight", element_at("areas", -1) / num_segments)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weight = coalesce("weight", lit(0.0))
    capacity = max_epochs * col("source_size")
    # Decimal sums are order-independent, which keeps the targets deterministic across runs.
    decimal_weight = weight.cast("decimal(38, 18)")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= capacity)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, decimal_weight)),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget * total_words - capped_words)
                / float(uncapped_weight)
            )
            <= level
        ):
            return sources.withColumn(
                "target", least(weight * level, capacity.cast("double"))
            )
        level = next_level


def _inverse_schedule_cdf(quantile: Column) -> Column:
    """Find the position where the schedule's CDF reaches ``quantile`` by solving a quadratic."""
    knots, areas = col("knots"), col("areas")
    target_area = quantile * element_at(areas, -1)
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    height = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    remaining_area = target_area - areas[segment]
    end_height = sqrt(greatest(height * height + 2 * slope * remaining_area, lit(0.0)))
    return (segment + 2 * remaining_area / (height + end_height)) / (size(knots) - 1)
