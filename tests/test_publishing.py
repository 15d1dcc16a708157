"""Test publishing to a fixed folder or catalog name, crash recovery and version retention."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from consort.sources.files import Folder
from consort.sources.fixed_folder import SnapshotFolder
from consort.sources.tables import VersionedTable
from tests.failures import stopped_at_publication


def test_folder_always_contains_latest_committed_version(spark, tmp_path):
    path = tmp_path / "report"
    folder = SnapshotFolder(spark, str(path), keep=2)
    for row_count in (1, 0, 2, 3):
        folder.replace(spark.range(row_count))
        assert pq.read_table(path).num_rows == row_count
    with stopped_at_publication(tmp_path, 1):
        folder.replace(spark.range(4))
    for _ in range(2):
        assert folder.reclaim() == []
        assert [df.count() for df in (folder.read(), *folder.retained())] == [3, 2]
        assert len(list((tmp_path / "report.versions").iterdir())) == 1


def test_reclaim_lists_versions_from_earlier_runs_without_deleting_them(
    spark, tmp_path
):
    for row_count in (1, 2, 3):
        folder = SnapshotFolder(spark, str(tmp_path / "report"), keep=2)
        folder.replace(spark.range(row_count))
    [expired_path] = folder.reclaim()
    assert pq.read_table(expired_path).num_rows == 1


def test_replace_rejects_folder_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        SnapshotFolder(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_versioned_table_lists_superseded_folders(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    initial_folders = table.folders()
    table.replace(spark.range(2))
    assert table.superseded(keep=2) == []
    table.update(spark.range(3))
    assert (
        table.superseded(keep=2) == table.superseded(keep=1) == initial_folders
        and Path(*initial_folders).exists()
    )


class SimulatedCrash(BaseException):
    """Simulate a process crash by bypassing ``except Exception`` handlers."""


def sizes(folder):
    return [df.count() for df in (folder.read(), *folder.retained())]


@pytest.fixture
def two_editions(spark, tmp_path):
    """Publish a one-row version, then an empty one, and return a factory that reopens the folder."""

    def open_folder():
        return SnapshotFolder(spark, str(tmp_path / "report"))

    for row_count in (1, 0):
        open_folder().replace(spark.range(row_count))
    return open_folder


@pytest.mark.parametrize("failure", [OSError, SimulatedCrash])
@pytest.mark.parametrize("failing_rename", [1, 2])
def test_failed_swap_preserves_committed_versions_and_ignores_staged_version(
    spark, tmp_path, monkeypatch, two_editions, failing_rename, failure
):
    original_move_to = Folder.move_to
    call_counter = count(1)
    failed_writer = two_editions()

    def move_or_fail(folder, path):
        if next(call_counter) == failing_rename:
            raise failure
        original_move_to(folder, path)

    monkeypatch.setattr(Folder, "exchange_with", lambda *_: False)
    monkeypatch.setattr(Folder, "move_to", move_or_fail)
    with pytest.raises(failure):
        failed_writer.replace(spark.range(3))

    needs_recovery = (failing_rename, failure) == (2, SimulatedCrash)
    assert [two_editions().recover() for _ in range(2)] == [needs_recovery, False]
    assert failed_writer.reclaim() == [] and sizes(two_editions()) == [0, 1]
    assert pq.read_table(tmp_path / "report.versions").num_rows == 1


def test_replace_recovers_folder_after_crash_between_renames(
    spark, tmp_path, two_editions
):
    def crash_mid_swap(version, target):
        target.move_to(f"{version.path}-retired")
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "exchange_with", crash_mid_swap)
        two_editions().replace(spark.range(3))
    assert not (tmp_path / "report").exists()
    two_editions().replace(spark.range(4))
    assert sizes(two_editions()) == [4, 0]
    assert sorted(
        pq.read_table(path).num_rows for path in two_editions().reclaim()
    ) == [1, 3]


def test_rollback_restores_retained_version_and_fails_when_none_remain(
    spark, two_editions
):
    two_editions().roll_back()
    with pytest.raises(LookupError):
        two_editions().roll_back()
    assert sizes(two_editions()) == [1]
    two_editions().replace(spark.range(5))
    assert sizes(two_editions()) == [5, 1]


def test_replace_and_rollback_use_atomic_swap_when_supported(
    spark, tmp_path_factory, monkeypatch, two_editions
):
    source, target = (
        Folder(spark, str(tmp_path_factory.mktemp("probe"))) for _ in range(2)
    )
    if not source.exchange_with(target):
        pytest.skip("this file system cannot exchange folders")
    monkeypatch.delattr(Folder, "move_to")
    two_editions().replace(spark.range(2))
    two_editions().roll_back()
    assert sizes(two_editions()) == [0]
