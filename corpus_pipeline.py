"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage processes the full output of the previous one, which is first materialized in the shared
directory. Earlier intermediate tables are then deleted, so a run stores at most two copies of the
corpus. The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in
other columns, very long texts and extra columns pass through, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from consort.llm.decontamination import drop_contaminated
from consort.llm.mixing import mix_sources
from consort.llm.pii import redact_pii
from consort.llm.quality_rules import drop_low_quality
from consort.llm.queries import read_table
from consort.llm.simhash import drop_near_duplicates
from consort.sources.scratch import chain_of_stages


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or mostly boilerplate."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate texts, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources, including null, into one shuffled epoch with a row per document copy."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    with chain_of_stages() as materialize:
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
    # The caller writes the final output, because reading it back would lose the row order.
    return STAGES[-1][1](spark, docs, sf_dir)
