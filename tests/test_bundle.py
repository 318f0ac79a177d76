"""The scheduled batch writes every report, each equal to running that report on its own."""

from __future__ import annotations

import datetime as dt

from headway.plans.bundle import BATCH_REPORTS, report_bundle, share_facts
from headway.plans.quality import duplicate_stop_visits
from headway.sources.store import latest
from headway.sources.tables import TransitData
from tests.tiny import at, date_key, tiny_data


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bundle_writes_every_report_as_run_alone(spark, sf001, scratch):
    data = TransitData.load(spark, sf001)
    out = f"{scratch}/reports"
    summary = {r["report_name"]: r for r in report_bundle(data, out).collect()}
    assert set(summary) == set(BATCH_REPORTS)
    for name, report in BATCH_REPORTS.items():
        stored = latest(spark, f"{out}/{name}")
        alone = report(data)
        assert stored.columns == alone.columns, name
        assert summary[name]["row_count"] == stored.count(), name
        assert _multiset(stored) == _multiset(alone), name


def test_repeated_visits_are_found_once_for_all_reports(spark, scratch):
    day = dt.date(2026, 3, 2)
    visit = (date_key(day), 1, "10", 100, 1, 1000, "T", "S1", "First", *[at(day, "0800")] * 4, 1, 0, 5, 0, 0)
    data = tiny_data(spark, stop_event=[(1, *visit), (2, *visit), (3, *visit[:-1], 1)])
    served = duplicate_stop_visits(share_facts(data, scratch))
    assert served.inputFiles() and all(f"{scratch}/duplicate_stop_visits/" in name for name in served.inputFiles())
    assert _multiset(served) == [(2, 1, 2)]
