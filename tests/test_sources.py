from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from consort.plans.report import pair_report
from consort.plans.validation import validate_sources
from consort.sources.files import Folder
from consort.sources.readers import read_source
from consort.sources.schemas import SchemaError, declared_schema
from consort.sources.scratch import new_scratch_path, shared_folder
from consort.sources.tables import VersionedTable, open_table
from tests.fleets import Fleet, collect_records, utc

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_single_pair_fleet() -> Fleet:
    return Fleet().subscribe(1).subscribe(2).ping(1, "2024-01-05").ping(2, "2024-01-05")


def test_sources_support_mixed_locations_and_need_only_required_columns(
    spark, tmp_path
):
    source_dfs = make_single_pair_fleet().sources(spark)
    source_dfs["products"].withColumn("colour", lit("red")).write.saveAsTable(
        "catalog_products"
    )
    source_dfs["positions"].drop("loaded_at").write.parquet(str(tmp_path / "pings"))
    VersionedTable(spark, str(tmp_path / "published")).replace(
        source_dfs["subscriptions"]
    )
    sources = {
        "subscriptions": str(tmp_path / "published"),
        "products": "catalog_products",
        "positions": str(tmp_path / "pings"),
        "accounts": source_dfs["accounts"].drop("customer_name"),
    }
    assert pair_report(spark, sources).count() == 1


@pytest.mark.parametrize("query", [pair_report, validate_sources])
def test_schema_error_lists_all_invalid_columns(spark, query):
    sources = make_single_pair_fleet().sources(spark)
    sources["positions"] = (
        sources["positions"].drop("latitude").withColumn("accessid", lit(1.0))
    )
    with pytest.raises(
        SchemaError, match="accessid is double, not bigint.*latitude is missing"
    ):
        query(spark, sources)


def test_narrow_types_are_upcast_and_timestamp_ntz_is_read_as_utc(stressed):
    # This hour does not exist in the session's time zone.
    raw_df = stressed.sql(
        "SELECT 7 AS ACCESSID, TIMESTAMP_NTZ '2024-03-10 02:30:00.000001' AS gpsrecord_timestamp,"
        " 1.5F AS longitude, 2.5BD AS latitude"
    )
    pings_df = read_source(stressed, {"positions": raw_df}, "positions")
    assert pings_df.schema.toNullable() == declared_schema("positions")
    assert list(collect_records(pings_df)[0].values()) == [
        7,
        utc("2024-03-10 02:30:00.000001"),
        1.5,
        2.5,
    ]


def session_stub(master, checkpoint_dir):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    assert new_scratch_path(session_stub("yarn", "hdfs:///shared/"), "x").startswith(
        "hdfs:///shared/x-"
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert Path(shared_folder(session_stub("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session_stub("yarn", None))


@pytest.mark.parametrize("in_catalog", [False, True], ids=["folder", "catalog"])
def test_replace_is_atomic(spark, tmp_path, in_catalog):
    table = open_table(spark, "published" if in_catalog else str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()

    failing_col = (
        when(col("id") < 99, "fine").otherwise(raise_error("disk full")).alias("word")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).select(failing_col))
    assert table.read().count() == 3

    table.replace(spark.range(5).select(failing_col))
    assert collect_records(table.read()) == [{"word": "fine"}] * 5
    assert [row["id"] for row in collect_records(snapshot_df, "id")] == [0, 1, 2]


def make_month_df(spark, month, num_rows):
    return spark.range(num_rows).withColumn("month", lit(month))


def test_update_modifies_only_affected_month_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), month="month")
    table.replace(
        make_month_df(spark, JANUARY, 2).union(make_month_df(spark, FEBRUARY, 3)),
        first=1,
    )
    january_path = table.folders()[0]

    table.update(make_month_df(spark, FEBRUARY, 4), second=2)
    assert table.read([FEBRUARY]).count() == 7
    table.update(make_month_df(spark, FEBRUARY, 0), drop_months=[FEBRUARY])
    assert table.folders() == [january_path]
    assert table.read([FEBRUARY]).count() == 0
    assert table.progress() == {"first": 1, "second": 2}


def test_update_rejects_schema_changes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.update(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.update(spark.range(1).toDF("other"))


def test_new_versions_are_discovered_without_relisting(spark, tmp_path, monkeypatch):
    reader = VersionedTable(spark, str(tmp_path))
    writer = VersionedTable(spark, str(tmp_path))
    assert not reader.exists()
    writer.record(batch=0)
    for table in (reader, writer):
        assert table.exists()
        monkeypatch.setattr(
            table._versions, "names", lambda: pytest.fail("listed again")
        )

    for batch_id in range(1, 5):
        writer.record(batch=batch_id)
    assert reader.progress() == writer.progress() == {"batch": 4}


def test_reader_finds_latest_version_after_cached_version_is_deleted(spark, tmp_path):
    reader = VersionedTable(spark, str(tmp_path))
    writer = VersionedTable(spark, str(tmp_path))
    writer.record(batch=0)
    assert reader.progress() == {"batch": 0}
    writer.record(batch=1)
    writer.record(batch=2)
    for old_version in sorted((tmp_path / "versions").glob("*.json"))[:-1]:
        old_version.unlink()
    assert reader.progress() == {"batch": 2}


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("1.json", "første")
    with pytest.raises(FileExistsError):
        folder.create("1.json", "second")
    assert [folder.read(name) for name in folder.names()] == ["første"]


def test_metadata_files_are_listed_in_descending_order(spark, tmp_path):
    for name in ["02", "10", "_draft", "07", ".07.crc", "01"]:
        (tmp_path / name).touch()
    assert list(Folder(spark, str(tmp_path)).names()) == ["10", "07", "02", "01"]
