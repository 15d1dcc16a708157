"""Export the labelled report for the dashboard as CSV files partitioned by month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from consort.plans.dashboard import labelled_report
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.fixed_folder import FileFormat, SnapshotFolder
from consort.sources.readers import Sources
from consort.sources.schemas import ACCOUNT
from consort.sources.scratch import checkpointed, new_scratch_path

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quotes are escaped by doubling. Null is written as an empty field and an empty string as "".
LOSSLESS_CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable on read, so keep them small.
    write_options={**_CSV_OPTIONS, "maxRecordsPerFile": 500_000},
    # Spark reads any value equal to nullValue as null, even if quoted, so use a sentinel that never
    # occurs in the data. Empty fields are read as null regardless.
    read_options={
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
)


def export_table(spark: SparkSession, path: str) -> SnapshotFolder:
    """Return the export at ``path``, which holds only the month partitions the dashboard loads."""
    return SnapshotFolder(spark, path, month="month", file_format=LOSSLESS_CSV)


def export(edition: Edition, target: str) -> None:
    """Overwrite the entire export, dropping months that are no longer in the report."""
    report = labelled_report(edition)
    columns = list(report.columns)
    columns.insert(columns.index(ACCOUNT) + 1, "customer_name")
    # Checkpointing the customers makes this a plain shuffle join, so skewed accounts can be split.
    enriched = report.join(checkpointed(edition.customers), ACCOUNT)
    export_table(edition.spark, target).replace(enriched.select(columns))


def dashboard_extract(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Export the report with customer, plan and market labels as CSV and read it back."""
    target = new_scratch_path(spark, "dashboard-export")
    export(Edition(spark, sources, settings), target)
    return export_table(spark, target).read()
