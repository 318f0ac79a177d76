"""The command line writes the same rows as the library calls it wraps."""

from __future__ import annotations

from headway.__main__ import main
from headway.plans import apc
from headway.sources.store import latest
from headway.sources.tables import TransitData, read_table, table_path


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_list(capsys):
    assert main(["list"]) == 0
    assert "apc_route" in capsys.readouterr().out.split()


def test_report(spark, sf0001, scratch, capsys):
    assert main(["report", "apc_route", "--tables", sf0001, "--out", scratch], spark) == 0
    stored = latest(spark, f"{scratch}/apc_route")
    assert _multiset(stored) == _multiset(apc.apc_route(TransitData.load(spark, sf0001)))


def test_ingest(spark, sf0001, scratch, capsys):
    raw = table_path(sf0001, "fare_event")
    out = f"{scratch}/fare_event"
    assert main(["ingest", "fare_event", "--raw", raw, "--out", out], spark) == 0
    assert _multiset(read_table(spark, out, "fare_event")) == _multiset(
        read_table(spark, raw, "fare_event")
    )
