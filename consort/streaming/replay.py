"""Replay stored pings through a streaming job in load order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, percentile_approx, unix_micros

from consort.operators.loads import loaded_before
from consort.session import session_settings
from consort.sources.scratch import new_scratch_path
from consort.streaming.job import StreamJob, read_ping_stream

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_ROWS_PER_PARTITION = 100_000


def replay(positions: DataFrame, job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Feed the pings to ``job`` unchanged, in roughly equal batches, and return its result.

    The job stops after each batch and resumes from its checkpoint for the next, as it does when
    a scheduler starts it after every load.
    """
    spark = positions.sparkSession
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    load_time_quantiles = percentile_approx(unix_micros("loaded_at"), quantiles)
    row_count, cutoffs = positions.agg(count("*"), load_time_quantiles).first()
    load_filters = [
        lit(False),
        *map(loaded_before, sorted(set((cutoffs or [])[:-1]))),
        lit(True),
    ]

    landing_path = new_scratch_path(spark, "landing")
    with session_settings(spark, _replay_settings(spark, row_count // num_batches)):
        for was_loaded, is_loaded in pairwise(load_filters):
            positions.where(is_loaded & ~was_loaded).write.parquet(
                landing_path, mode="append"
            )
            job.catch_up(read_ping_stream(spark, landing_path))
    return job.finish()


def _replay_settings(spark: SparkSession, rows_per_batch: int) -> dict[str, str]:
    max_partitions = 2 + rows_per_batch // _MIN_ROWS_PER_PARTITION
    return {
        # AQE cannot coalesce streaming state partitions, so small batches start with fewer
        # shuffle partitions than the session default.
        _SHUFFLE_PARTITIONS_SETTING: str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), max_partitions)
        ),
        # The next batch follows immediately, so skip empty batches that only advance the watermark.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
