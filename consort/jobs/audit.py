"""Validate an externally produced report table against the sources.

The report rules allow any pair of a period's highest SIM, so two correct reports can differ. The
audit therefore checks each stored row against the rules. This only requires looking up the row's
two pings, not generating pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, monotonically_increasing_id, when

from consort.functions.times import MINUTE
from consort.operators.lookups import Lookup
from consort.operators.pairing import (
    FIRST_PING_COLUMNS,
    GAP_AND_MILES_COLUMNS,
    GROUP_PERIOD_KEYS,
    PAIR_COLUMNS,
    PING_COLUMNS,
    SECOND_PING_COLUMNS,
    pair_gap,
    alias_columns,
    with_gap_and_miles,
)
from consort.operators.periods import period_labels
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_location
from consort.sources.schemas import SIM, TIME, SchemaError, as_utc_timestamp
from consort.sources.scratch import staged
from consort.sources.tables import open_table

VALID = "valid"
MILES_TOLERANCE = 0.001


def audit_report(
    spark: SparkSession,
    sources: Sources,
    report: str | DataFrame,
    target: str,
    settings: ReportSettings | None = None,
) -> DataFrame:
    """Audit a report without modifying it and publish all findings other than 'valid'.

    Args:
        report: The report to audit, as a path, catalog name or DataFrame.
        target: The path or catalog name of the output table for validation failures.

    Returns:
        All findings, including valid ones. See :func:`findings`.
    """
    if isinstance(report, str) and report.rstrip("/") == target.rstrip("/"):
        raise ValueError("the findings must not replace the audited report")
    df = read_location(spark, report) if isinstance(report, str) else report
    results = staged(
        findings(Edition(spark, sources, settings, text_ids=True), df), "findings"
    )
    open_table(spark, target).replace(results.where(col("finding") != VALID))
    return results


def findings(edition: Edition, report: DataFrame) -> DataFrame:
    """Return one finding per stored or expected group, month and period. Null keys are 'extra'.

    Args:
        report: Must have the columns of both pings, the gap in minutes, the distance in miles,
            and ``group_id`` or ``group_id_t1``. A missing ``month`` or ``period`` column is
            derived from the first ping's timestamp.

    Returns:
        The highest stored first SIM, the expected SIM, and the first ``finding`` that applies:
        'missing', 'extra', 'repeated', 'no_such_pair', 'not_highest', 'wrong_measure' or
        'valid'.
    """
    actual = _validate_against_sources(
        edition, staged(_normalize_stored_report(edition, report), "claims")
    )
    expected = edition.report.select(
        *GROUP_PERIOD_KEYS, col("objectid_t1").alias("expected_sim")
    )
    grouped = actual.unionByName(expected, allowMissingColumns=True).groupBy(
        GROUP_PERIOD_KEYS
    )
    agg_cols = ["stored_sim", "expected_sim", "is_pair", "measures_agree"]
    summary = grouped.agg(
        count("is_pair").alias("rows"), *[F.max(c).alias(c) for c in agg_cols]
    )
    finding = (
        when(col("rows") == 0, "missing")
        .when(isnull("expected_sim"), "extra")
        .when(col("rows") > 1, "repeated")
        .when(~col("is_pair"), "no_such_pair")
        .when(col("stored_sim") != col("expected_sim"), "not_highest")
        .when(~col("measures_agree"), "wrong_measure")
        .otherwise(VALID)
    )
    return summary.select(
        *GROUP_PERIOD_KEYS, "stored_sim", "expected_sim", finding.alias("finding")
    )


def _normalize_stored_report(edition: Edition, report: DataFrame) -> DataFrame:
    """Conform the report to this library's schema and add a unique row ID, ``claim``."""
    types = {field.name.lower(): field.dataType for field in report.schema}
    group_col = "group_id" if "group_id" in types else "group_id_t1"
    if missing := [
        name
        for name in [group_col, *PAIR_COLUMNS, *GAP_AND_MILES_COLUMNS]
        if name not in types
    ]:
        raise SchemaError(f"the stored report lacks the columns {', '.join(missing)}")

    def cast_like(name: str, source_col: str) -> Column:
        if source_col == TIME:
            return as_utc_timestamp(name, types[name]).alias(name)
        return (
            col(name)
            .try_cast(edition.positions.schema[source_col].dataType)
            .alias(name)
        )

    labels = period_labels("noted_datetime_t1", edition.settings)
    stored_labels = {
        "month": col("month").cast("date"),
        "period": col("period").cast("long"),
    }
    df = report.select(
        monotonically_increasing_id().alias("claim"),
        col(group_col).try_cast("long").alias("group_id"),
        *[
            cast_like(name, source_col)
            for name, source_col in zip(PAIR_COLUMNS, PING_COLUMNS * 2)
        ],
        *alias_columns(GAP_AND_MILES_COLUMNS, ["stored_minutes", "stored_miles"]),
        *[expr.alias(name) for name, expr in stored_labels.items() if name in types],
    )
    return df.select(
        "*", *[expr.alias(name) for name, expr in labels.items() if name not in types]
    )


def _validate_against_sources(edition: Edition, report: DataFrame) -> DataFrame:
    """Check each row for a valid source pair (``is_pair``) and measures (``measures_agree``)."""
    lookup_cols = [SIM, TIME, "sought_longitude", "sought_latitude"]
    first, second = (
        report.select(
            "claim", *GROUP_PERIOD_KEYS, *alias_columns(ping_cols, lookup_cols)
        )
        for ping_cols in (FIRST_PING_COLUMNS, SECOND_PING_COLUMNS)
    )
    matched = Lookup(first.union(second)).join_to(
        edition.tagged, [*GROUP_PERIOD_KEYS, SIM, TIME]
    )
    matched = matched.where(
        "longitude <=> sought_longitude AND latitude <=> sought_latitude"
    )
    match_flags = matched.groupBy("claim").agg(
        (F.min(SIM) < F.max(SIM)).alias("has_two_sims")
    )

    minutes, miles = map(col, GAP_AND_MILES_COLUMNS)
    is_pair = col("has_two_sims") & (
        pair_gap() <= edition.settings.band_minutes * MINUTE
    )
    stored_miles = col("stored_miles")
    miles_agree = (F.abs(miles - stored_miles) <= MILES_TOLERANCE) | miles.eqNullSafe(
        stored_miles
    )
    measures_agree = miles_agree & (minutes == col("stored_minutes"))
    return with_gap_and_miles(report.join(match_flags, "claim", "left")).select(
        *GROUP_PERIOD_KEYS,
        col("objectid_t1").alias("stored_sim"),
        is_pair.eqNullSafe(True).alias("is_pair"),
        measures_agree.eqNullSafe(True).alias("measures_agree"),
    )
