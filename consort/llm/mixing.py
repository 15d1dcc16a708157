"""Mix sources to target weights using Poisson resampling.

A source's target share of the budget determines its sampling rate. The number of copies of each
document is drawn from a Poisson distribution with that rate as its mean. Sampling is hash-based, so
it needs no coordination between tasks and is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from consort.llm.columns import let, unique_column_name, uniform
from consort.llm.joins import lookup_join
from consort.sources.scratch import staged

# Poisson tail mass beyond this many standard deviations is below the uniform sample's resolution.
_POISSON_TAIL_STDDEVS = 9

# Generate a document's copies in blocks of this size so they can be distributed across tasks.
_COPIES_PER_BLOCK = 32

# AQE cannot split the shuffle's range partitions, so the partition count scales with output size.
PARTITION_CHARS = 128 << 20


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute ``chars``, ``target_weight`` and the required sampling ``rate`` per ``source``.

    Args:
        weights: The relative share of characters per source. Unlisted sources get zero weight.
            The share of a listed source with no text is redistributed to the others.
        temperature: If ``weights`` is omitted, each share is proportional to
            ``chars ** (1 / temperature)``. 1 keeps the original mix; higher values flatten it.
        epochs: The output size as a multiple of the corpus size.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")

    chars = col("chars")
    if weights is None:
        raw_weight = F.pow(chars, 1 / temperature)
    else:
        weight_exprs = [
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        raw_weight = coalesce(*weight_exprs, lit(0.0))
    raw_weight = when(chars > 0, raw_weight).otherwise(0.0)

    char_count = coalesce(F.sum(length("text")), lit(0))
    source_sizes_df = staged(
        docs.groupBy("source").agg(char_count.alias("chars")), "sources"
    )
    total_chars, total_weight = source_sizes_df.agg(
        F.sum(chars), F.sum(raw_weight)
    ).first()
    target_weight = raw_weight / (total_weight or 1.0)
    rate = target_weight * float(epochs * (total_chars or 0)) / greatest(chars, lit(1))
    return source_sizes_df.withColumns({"target_weight": target_weight, "rate": rate})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    partition_chars: int = PARTITION_CHARS,
) -> DataFrame:
    """Upsample or downsample each source to its target weight, then shuffle the result.

    Reads ``doc_id``, ``source`` and ``text``; see ``compute_sampling_rates`` for the arguments.
    Null is treated as its own source. Null and empty texts do not count towards a source's size
    but are still sampled at its rate. Rows with the same ID and source get the same number of
    copies. If the ID is null, the text is hashed instead.

    Args:
        partition_chars: The approximate maximum number of characters per partition. Does not
            affect the output rows or their order.

    Returns:
        One row per copy, globally sorted by ``shuffle_key``. Adds or replaces ``target_weight``,
        ``rate``, ``n_copies``, ``copy`` (zero-based) and ``shuffle_key``. Corresponding copies of
        rows with the same ID and source have equal keys and are adjacent, in unspecified order.
        Empty input produces no rows.
    """
    rates_df = compute_sampling_rates(docs, weights, temperature, epochs)
    joined_df = lookup_join(
        docs,
        array("source"),
        rates_df.select(array("source").alias("key"), "target_weight", "rate"),
        lambda entry: {"target_weight": entry["target_weight"], "rate": entry["rate"]},
        spread_by="doc_id",
    )
    hash_cols = [lit(seed), "doc_id", "source", when(isnull("doc_id"), col("text"))]
    sampled_df = joined_df.withColumn(
        "n_copies", poisson_quantile(col("rate"), uniform(*hash_cols))
    )

    block_col = unique_column_name(docs, "block")
    last_copy = col("n_copies") - 1
    starts = when(
        last_copy >= 0, sequence(lit(0).cast("long"), last_copy, lit(_COPIES_PER_BLOCK))
    )
    blocks_df = sampled_df.withColumn(block_col, explode(starts))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expected_chars, max_rate = rates_df.agg(
        F.sum(col("chars") * col("rate")), F.max("rate")
    ).first()
    num_partitions = max(
        num_partitions, math.ceil((expected_chars or 0) / partition_chars)
    )
    if (max_rate or 0) > _COPIES_PER_BLOCK:
        blocks_df = blocks_df.repartition(
            num_partitions, xxhash64(*hash_cols, block_col)
        )

    copy_ids = sequence(
        col(block_col), least(col(block_col) + _COPIES_PER_BLOCK - 1, last_copy)
    )
    copies_df = blocks_df.withColumn("copy", explode(copy_ids)).drop(block_col)
    keyed_df = copies_df.withColumn("shuffle_key", uniform(*hash_cols, "copy"))
    # The keys are uniform, so range bounds are known without the sampling pass of a global sort.
    partitioned_df = keyed_df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    return partitioned_df.sortWithinPartitions("shuffle_key", "doc_id", "copy")


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Probability masses are computed relative to that of the lowest possible count, which avoids
    underflow for large means. The cost is O(sqrt(mean)).
    """
    half_width = _POISSON_TAIL_STDDEVS * sqrt(mean)
    lower_bound = greatest(floor(mean - half_width), lit(0))
    counts = sequence(lower_bound, ceil(mean + half_width) + _POISSON_TAIL_STDDEVS)

    def make_state(mass: Column, total: Column, count: Column) -> Column:
        return struct(mass.alias("mass"), total.alias("total"), count.alias("passed"))

    def accumulate(limit: Column) -> Column:
        def update_state(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["mass"]
            quantile = acc["passed"] + (total <= limit).cast("long")
            return make_state(acc["mass"] * mean / (count + 1), total, quantile)

        return aggregate(
            counts, make_state(lit(1.0), lit(0.0), lower_bound), update_state
        )

    total_mass = accumulate(lit(0.0))["total"]
    return let(probability * total_mass, lambda limit: accumulate(limit)["passed"])
