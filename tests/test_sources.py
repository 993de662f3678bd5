"""Tests for sources and sinks: stored tables, the JSON export, bar files and live fetches."""

import json
import math
from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest

from heatboard import schemas
from heatboard.operators.versions import (
    clean_bars,
    dedup_with_version_count,
    require_unique,
)
from heatboard.plans.export.jobs import export_from_responses, records_json_round_trip
from heatboard.plans.ingest.jobs import ingest_csv_bars
from heatboard.sources import store
from heatboard.sources.files import fingerprint
from heatboard.sources.quotes import QUOTE_FIELDS, fetch_bars
from heatboard.sources.store import KeyedTable, Table
from heatboard.sources.tables import scan_bars
from heatboard.sources.universe import build_sector_universe
from heatboard.workspace import get_checkpoint_dir

PAIR_SCHEMA = "key int, value int"


def make_pairs_df(spark, *rows):
    return spark.createDataFrame(list(rows), PAIR_SCHEMA)


def content(table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_rejected_or_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), PAIR_SCHEMA)
    assert content(table) == []
    table.replace(make_pairs_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="unique"):
        table.replace(
            make_pairs_df(spark, (2, 1), (2, 2)),
            audit=lambda df: require_unique(df, ["key"]),
        )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1).selectExpr(
                "1 AS key", "int(raise_error('disk full')) AS value"
            )
        )
    assert content(table) == [(1, 1)]
    table.replace(make_pairs_df(spark, (3, 3)))
    assert content(table) == [(3, 3)]


def test_labeled_write_is_idempotent(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/with space", PAIR_SCHEMA)
    for value in (1, 2):
        table.append(make_pairs_df(spark, (1, value)), "batch-0")
    table.append(make_pairs_df(spark, (1, 3)), "batch-1")
    assert content(table) == [(1, 1), (1, 3)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_LIVE_COMMITS", 2)
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    table.upsert(make_pairs_df(spark, (1, 1), (2, 2), (3, 3)))
    table.upsert(
        make_pairs_df(spark, (2, 0)),
        "second",
        delete=make_pairs_df(spark, (2, 2), (3, 3)).select("key"),
    )
    assert content(table) == [(1, 1), (2, 0)]
    table.upsert(make_pairs_df(spark, (2, 5), (4, 4)))
    table.upsert(make_pairs_df(spark, (2, 0)), "second")
    assert content(table) == [(1, 1), (2, 5), (4, 4)]
    assert len(table.log.live_paths()) == 1


def test_small_upserts_are_compacted_without_full_rewrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_LIVE_COMMITS", 2)
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], section="key % 2")
    table.upsert(spark.range(20_000).selectExpr("int(id) key", "hash(id) value"))
    table.upsert(
        make_pairs_df(spark, (1, 0)), delete=make_pairs_df(spark, (3, 3)).select("key")
    )
    for value in (1, 2):
        table.upsert(make_pairs_df(spark, (1, value)))
    reopened = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    assert [commit[:2] for commit in reopened.log.live_commits()] == [
        (1, "full"),
        (6, "merged"),
    ]
    assert reopened.read(sections=[1]).where("key < 5").collect() == [(1, 2)]


def test_fingerprint_detects_same_size_rewrite_of_nested_file(spark, tmp_path):
    file = tmp_path / "day=1" / "part-0"
    file.parent.mkdir()
    file.write_text("old")
    before = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == before
    file.write_text("new")
    assert fingerprint(spark, str(tmp_path)) != before


def test_upsert_ignores_older_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"], version=["value"])
    table.upsert(make_pairs_df(spark, (1, 5), (2, 5)))
    table.upsert(make_pairs_df(spark, (1, 4), (2, 6)))
    assert content(table) == [(1, 5), (2, 6)]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_scan_bars_reads_supported_formats(spark, tmp_path, file_format):
    day, path = date(2024, 1, 4), f"{tmp_path}/bars"
    bars_df = spark.createDataFrame(
        [("007", day, 1.5, 2**40), ("008", day, math.nan, None)], schemas.BAR_SCHEMA
    )
    bars_df.write.format(file_format).option("header", True).save(path)
    actual = sorted(map(tuple, scan_bars(spark, path, file_format).collect()))
    assert actual == [("007", day, 1.5, 2**40), ("008", day, None, None)]


def test_failed_fetch_produces_error_row(spark):
    def fake_fetch(symbol: str) -> pd.DataFrame:
        if symbol == "1618.T":
            raise TimeoutError("made-up outage")
        bars = [
            (date(2024, 1, day), 1.0, 2.0, 0.5, close, 9)
            for day, close in ((4, 1.5), (5, math.nan))
        ]
        return pd.DataFrame(bars if symbol == "1617.T" else [], columns=QUOTE_FIELDS)

    fetched_df = fetch_bars(build_sector_universe(spark), fake_fetch).select(
        "code", "bar_no", "close_price", "error_text"
    )
    assert sorted(map(tuple, fetched_df.collect())) == [
        ("1617", 1, 1.5, None),
        ("1617", 2, None, None),
        ("1618", 0, None, "TimeoutError: made-up outage"),
    ]
