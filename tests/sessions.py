"""Test helpers for creating Spark sessions and inspecting query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consort.operators.lookups import BROADCAST_BYTES_SETTING
from consort.operators.skew import SLICE_ROWS_SETTING


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create an isolated session with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def under_stress(spark: SparkSession) -> SparkSession:
    """Create a non-UTC session that forces small tables through the large-table code paths."""
    return create_session(
        spark,
        {
            SLICE_ROWS_SETTING: "5",
            BROADCAST_BYTES_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the executed plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")
