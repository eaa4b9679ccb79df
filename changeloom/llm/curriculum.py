"""Mix sources with weights that vary over training, using only DataFrame functions.

A schedule lists a source's weights at evenly spaced knots from the start of training (0) to its
end (1), linearly interpolated. Its integral is the source's overall weight and sets its target
word count. Its cumulative integral, scaled to the target, is the demand for the source's words
up to each position. A source's documents are repeated once per epoch in a seeded random order,
and each is placed where the cumulative demand reaches its midpoint word offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeloom.llm.corpus import deduplicate_by_id, text_or_empty
from changeloom.operators.joins import join_on, lookup
from changeloom.operators.ordered import Ordering, number_rows, sum_before
from changeloom.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules to sources round-robin, in code point order with nulls last."""
    sources = docs.select(
        F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in knots]) for knots in schedules)
    )
    numbered = number_rows(sources, ["unnamed", "source"], "turn", start=0)
    schedule_index = (F.col("turn") % len(schedules)).cast("int")
    return numbered.select(
        "source", F.get(schedule_array, schedule_index).alias("schedule")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    Args:
        docs: `doc_id`, `source` and `text`. Other columns are ignored. Null is treated as its own
            source. Rows with a null id are dropped, and the rest are deduplicated by id.
        schedules: One row per `source` with its `schedule`, an array of non-negative weights.
            Sources with a missing or all-zero schedule are not sampled.
        share: Size of the mix, as a fraction of the total word count.
        max_epochs: Maximum passes over a source. Any shortfall is reallocated to other sources.
        seed: Random seed for the document order within each source.

    Returns:
        One row per document, sorted by first position: `doc_id`, `size` in words, `source_size`,
        the source's `target`, `taken` (words sampled), `source`, and `positions` from 0 to 1, one
        per epoch that samples it. Documents are never split, so a source misses its target by at
        most half a document. Null and empty texts are never sampled. Empty input returns no rows.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sort_key = F.xxhash64("doc_id", F.lit(seed)).alias("lot")
    doc_sizes = materialize(
        deduplicate_by_id(docs).select("doc_id", "source", word_count, sort_key)
    )
    ordering = Ordering.of(doc_sizes, "source", ["lot", "doc_id"])
    offsets = ordering.annotate(doc_sizes, before=sum_before("size"))
    targets = _compute_source_targets(doc_sizes, schedules, share, max_epochs)

    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("before")
        + F.col("size") / 2,
    )
    sampled = F.filter(
        midpoints, lambda mid: (mid < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled, lambda mid: _schedule_inverse_cdf(mid / F.col("target"))
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = {"boxed": F.struct("source")}
    joined = lookup(
        offsets.withColumns(join_key),
        targets.withColumns(join_key).drop("source"),
        "boxed",
    )
    joined = joined.withColumn("positions", positions)
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    plan = joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def sort_in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return documents with all their columns, once per sampled position, range-sorted by it."""
    sampled = plan.filter("taken > 0").select("doc_id", "positions")
    rows = (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(sampled, "doc_id")
    )
    exploded = rows.select(F.explode("positions").alias("position"), "doc_id", "row")
    return exploded.orderBy("position", "doc_id").select("row.*")


def _compute_source_targets(
    doc_sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, schedule, cumulative integral (`areas`) and target word count."""
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    schedule = F.col("schedule").cast("array<double>")
    constant_schedule = F.array_repeat(F.coalesce(F.get(schedule, 0), F.lit(0.0)), 2)
    sources = materialize(
        join_on(
            sizes,
            schedules.select("source", "schedule"),
            ["source"],
            "left",
            nulls_match=True,
        )
        .withColumn(
            "schedule",
            F.when(F.size(schedule) > 1, schedule).otherwise(constant_schedule),
        )
        .withColumn("areas", _cumulative_integral(F.col("schedule")))
        .withColumn("weight", F.element_at("areas", -1) / (F.size("schedule") - 1))
        .withColumn("supply", F.col("source_size") * max_epochs)
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources are exhausted in order of supply per weight. Every incorrect cutoff in
    # that order underestimates the words per weight of the remaining sources, so take the maximum.
    weighted = sources.filter("weight > 0").withColumn(
        "lasts", F.col("supply") / F.col("weight")
    )
    prefix_sums = Ordering.of(weighted, None, ["lasts", "source"]).annotate(
        weighted, supplied=sum_before("supply"), served=sum_before("weight")
    )
    remaining = F.lit(share * (total_words or 0)) - F.col("supplied")
    words_per_weight = prefix_sums.agg(
        F.max(F.try_divide(remaining, F.lit(total_weight) - F.col("served")))
    ).first()[0]
    target = F.least(
        F.col("supply").cast("double"), F.col("weight") * (words_per_weight or 0.0)
    )
    return sources.select(
        "source", "source_size", "schedule", "areas", target.alias("target")
    )


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate a schedule up to each knot, using the trapezoidal rule with unit spacing."""

    def append_area(areas: Column, knot: Column) -> Column:
        segment_area = (F.get(schedule, knot - 1) + F.get(schedule, knot)) / 2
        return F.array_append(areas, F.element_at(areas, -1) + segment_area)

    return F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1), F.array(F.lit(0.0)), append_area
    )


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the training position at which the row's source reaches `fraction` of its target."""
    target_area = fraction * F.element_at("areas", -1)
    num_segments = F.size("schedule") - 1
    knot = (
        F.least(
            F.size(F.filter("areas", lambda area: area <= target_area)), num_segments
        )
        - 1
    )
    left = F.get("schedule", knot)
    right = F.get("schedule", knot + 1)
    residual = target_area - F.get("areas", knot)
    # Solve left * x + (right - left) * x^2 / 2 = residual, in a form that also handles zero slope.
    weight = F.sqrt(F.greatest(left * left + 2 * (right - left) * residual, F.lit(0.0)))
    return (
        knot + F.coalesce(F.try_divide(2 * residual, left + weight), F.lit(0.0))
    ) / num_segments
