"""The command line finds the jobs and runs one into a new folder."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from lakeshelf.__main__ import discover_jobs, main
from lakeshelf.plans.inventory.ledger import stock_ledger_reconciliation_job
from lakeshelf.sources.lake import Lake


def test_jobs_are_discovered():
    jobs = discover_jobs()
    for name in ("silver_sales", "daily_store_sales", "customer_sessions",
                 "ingest_pos_feed_files", "demand_forecast_backtest"):
        assert name in jobs


def test_list_and_run(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert "daily_store_sales" in capsys.readouterr().out
    out = tmp_path / "daily"
    main(["run", "daily_store_sales", "--data", tiny_dir, "--out", str(out)])
    table = pq.read_table(str(out))
    assert table.num_rows > 0 and "revenue" in table.column_names


def test_landed_tables_serve_reports(spark, tiny_dir, tmp_path):
    lake, out = str(tmp_path / "lake"), str(tmp_path / "ledger")
    for name, table in (("inventory_snapshots", "inventory"), ("stock_changes", "stock_changes")):
        main(["land", os.path.join(tiny_dir, f"{name}.parquet"), "--table", table, "--source", "ERP_SYSTEM",
              "--lake", lake, "--parquet"])
    main(["run", "stock_ledger_reconciliation", "--lake", lake, "--out", out])
    want = stock_ledger_reconciliation_job(spark, tiny_dir)
    got = spark.read.parquet(out)
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_landed_csv_gets_inferred_types(spark, tmp_path):
    feed = tmp_path / "visits.csv"
    feed.write_text("store,visits,share,day,note\n7,12,0.5,2025-03-01,\n8,,1,2025-03-02,late\n")  # made up
    main(["land", str(feed), "--table", "visits", "--source", "DOOR_COUNTERS", "--lake", str(tmp_path / "lake")])
    landed = Lake(spark, str(tmp_path / "lake")).read("bronze", "visits")
    assert landed.dtypes[:5] == [("store", "int"), ("visits", "int"), ("share", "double"), ("day", "date"),
                                 ("note", "string")]
    assert landed.count() == 2 and landed.first().source_system == "DOOR_COUNTERS"
