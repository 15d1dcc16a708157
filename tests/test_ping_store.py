"""Live report micro-batches avoid unnecessary lookups against the stored ping history."""

from __future__ import annotations

from consort.plans.edition import Edition
from consort.streaming import store
from consort.streaming.report import LiveReport
from tests.fleets import Fleet, collect_records


def test_history_lookup_is_limited_to_pings_near_earlier_batches(
    spark, tmp_path, monkeypatch
):
    lookup_sizes = []
    original_within_reach = store.within_reach

    def spy_within_reach(history, new, *args, **kwargs):
        lookup_sizes.append((history.count(), new.count()))
        return original_within_reach(history, new, *args, **kwargs)

    monkeypatch.setattr(store, "within_reach", spy_within_reach)
    edition = Edition(spark, Fleet().subscribe(1).subscribe(2).sources(spark))
    job = LiveReport(edition, str(tmp_path))
    first_batch = Fleet().ping(1, "2024-01-04 23:50").ping(2, "2024-01-04 23:00")
    second_batch = Fleet().ping(2, "2024-01-05 00:10").ping(1, "2024-01-04 23:50")
    second_batch.ping(1, "2024-01-15 12:00").ping(2, "2024-01-15 12:05")
    for batch_id, fleet in enumerate([first_batch, second_batch]):
        job.apply_batch(spark.createDataFrame(fleet.table("positions")), batch_id)

    gaps = [
        row["between_two_accessid_minutes"]
        for row in collect_records(job.result(), "period")
    ]
    assert gaps == [20, 5] and lookup_sizes == [(2, 1)]
