"""Streaming jobs: order and batching do not change results; restarts neither lose nor repeat."""

from __future__ import annotations

import shutil
import tempfile


from contrail.plans.reports import revisions_stream_latest_report
from contrail.sources.tables import read_table
from contrail.streaming.revisions import run_latest_revisions


def test_latest_revisions_do_not_depend_on_batching(spark, sf0001):
    revisions = read_table(spark, sf0001, "ontime_revisions")
    single = tempfile.mkdtemp(prefix="rev1-")
    revisions.coalesce(1).write.mode("overwrite").parquet(single + "/in")
    split = tempfile.mkdtemp(prefix="rev2-")
    revisions.repartition(5).write.mode("overwrite").parquet(split + "/in")
    a = run_latest_revisions(spark, single + "/in", single + "/out", single + "/ckpt")
    b = run_latest_revisions(spark, split + "/in", split + "/out", split + "/ckpt", max_files_per_trigger=1)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert len(rows_a) == len({r[0] for r in rows_a})


def test_latest_revisions_match_brute_force(spark, sf001, tmp_path):
    from contrail.streaming.revisions import revision_records

    source = read_table(spark, sf001, "ontime_revisions")
    folder = str(tmp_path / "in")
    source.repartition(3).write.parquet(folder)
    got = {r["FlightKey"]: r for r in run_latest_revisions(spark, folder, str(tmp_path / "out"), str(tmp_path / "ckpt")).collect()}
    records = [r.asDict() for r in revision_records(source).collect()]
    by_key = {}
    for r in records:
        by_key.setdefault(r["FlightKey"], {})[r["RecordDigest"]] = r
    assert set(got) == set(by_key)
    for key, distinct in by_key.items():
        top = max((r["ReleasedAt"], r["SourceFile"]) for r in distinct.values())
        winners = [r for r in distinct.values() if (r["ReleasedAt"], r["SourceFile"]) == top]
        g = got[key]
        assert g["Revisions"] == len(distinct)
        assert (g["ReleasedAt"], g["SourceFile"]) == top
        if len(winners) > 1:
            assert g["State"] == "conflict" and g["ArrDelay"] is None
        else:
            assert g["State"] == "latest" and g["ArrDelay"] == winners[0]["ArrDelay"] and g["Tail_Number"] == winners[0]["Tail_Number"]


def test_revisions_are_read_from_a_table_of_one_file_and_from_a_folder_of_files(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "ontime_revisions").repartition(3).write.parquet(str(tmp_path / "ontime_revisions.parquet"))
    folder, file = (revisions_stream_latest_report(spark, root).collect() for root in (str(tmp_path), sf0001))
    assert sorted(folder, key=str) == sorted(file, key=str) != []
