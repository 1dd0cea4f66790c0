"""KPIs corrected day by day equal KPIs computed anew."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeshelf.plans.layers import gold, silver
from lakeshelf.plans.uploads import kpi_upkeep
from lakeshelf.plans.uploads.loads import ingest_pos_feed_files, upsert_corrections
from lakeshelf.sources import feeds
from lakeshelf.sources.lake import Lake
from tests.compare import rows_of, same
from tests.conftest import tables_root

NAN = float("nan")


def assert_same(got, want):
    got, want = rows_of(got), rows_of(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(a, b, 1e-9) for a, b in zip(g, w)), (g, w)


def line(number, day, price=10.0, quantity=1, region="Metro", discount=0.0, at=0):
    """A made-up sale that arrives on a day of May, with what an upload adds to it."""
    moment = dt.datetime(2025, 5, day, 12, at)
    return (number, 1, 2, 3, "Deli", quantity, price, discount, None, "CASH", region, moment, moment, f"f{at}", 2)


SCHEMA = feeds.ddl(feeds.SALES_FIELDS) + ", file_name string, line_no bigint"


@pytest.fixture()
def small(spark):
    sales = spark.createDataFrame([
        line("a", 1), line("b", 1, price=NAN), line("c", 1, discount=None), line(None, 1, price=5.0),
        line("d", 1, region=None), line("e", 1, region="Harbor", price=0.1)], SCHEMA)
    uploads = spark.createDataFrame([
        line("b", 2, price=7.0),  # the last NaN goes
        line("c", 2, discount=0.5), line("e", 2, quantity=0),  # Harbor is left empty
        line("a", 3, region="Harbor"), line("a", 3, region="Upland", at=1),  # the later line counts
        line("d", 4, region=None),  # same values again
        line("n", 4, price=NAN), line("n", 5, price=None), line(None, 5)], SCHEMA)
    return silver.clean_sales(sales), uploads


def test_corrections_take_replaced_values_back(spark, small):
    sales, uploads = small
    lake = Lake.fresh(spark)
    upkeep = kpi_upkeep.SalesKpiUpkeep(lake)
    upkeep.start(sales)
    got = upkeep.run(uploads)
    assert_same(got.collect(), [
        (dt.date(2025, 5, 2), "Metro", "Deli", 27.0, 3), (dt.date(2025, 5, 2), "Harbor", "Deli", None, 0),
        (dt.date(2025, 5, 3), "Metro", "Deli", 17.0, 2), (dt.date(2025, 5, 3), "Upland", "Deli", 10.0, 1),
        (dt.date(2025, 5, 4), None, "Deli", 10.0, 1), (dt.date(2025, 5, 4), "Metro", "Deli", NAN, 3),
        (dt.date(2025, 5, 5), "Metro", "Deli", 17.0, 2)])
    assert_same(lake.read("gold", "sales_kpis").collect(), gold.sales_kpis(upkeep.sales()).collect())


def test_a_stop_at_any_write_loses_and_repeats_nothing(spark, small, monkeypatch):
    sales, uploads = small
    lake = Lake.fresh(spark)
    kpi_upkeep.SalesKpiUpkeep(lake).start(sales)
    monkeypatch.setattr(kpi_upkeep, "FOLD_AFTER", 2)
    write, state = Lake.write, {"left": 0}

    def failing(self, *args, **kwargs):
        state["left"] -= 1
        if state["left"] < 0:
            raise OSError("made-up failure")
        return write(self, *args, **kwargs)

    monkeypatch.setattr(Lake, "write", failing)
    for allowed in (1, 2, 3, 5, 7, 100):
        state["left"] = allowed
        try:
            got = kpi_upkeep.SalesKpiUpkeep(lake).run(uploads)
        except OSError:
            continue
    other = Lake.fresh(spark)
    state["left"] = 1000
    plain = kpi_upkeep.SalesKpiUpkeep(other)
    plain.start(sales)
    assert_same(got.collect(), plain.run(uploads).collect())
    assert_same(lake.read("gold", "sales_kpis").collect(), gold.sales_kpis(plain.sales()).collect())


def test_a_stop_between_published_days_loses_and_repeats_nothing(spark, small, monkeypatch):
    sales, uploads = small
    lake = Lake.fresh(spark)
    kpi_upkeep.SalesKpiUpkeep(lake).start(sales)
    publish, state = Lake.publish, {"left": 0}

    def failing(self, *args):
        state["left"] -= 1
        if state["left"] < 0:
            raise OSError("made-up failure")
        publish(self, *args)

    monkeypatch.setattr(Lake, "publish", failing)
    for allowed in (3, 4, 5, 5):  # each run publishes its changes and sums first
        state["left"] = allowed
        with pytest.raises(OSError):
            kpi_upkeep.SalesKpiUpkeep(lake).run(uploads)
    state["left"] = 1000
    upkeep = kpi_upkeep.SalesKpiUpkeep(lake)
    got = upkeep.run(uploads)
    plain = kpi_upkeep.SalesKpiUpkeep(Lake.fresh(spark))
    plain.start(sales)
    assert_same(got.collect(), plain.run(uploads).collect())
    assert_same(lake.read("gold", "sales_kpis").collect(), gold.sales_kpis(plain.sales()).collect())
    assert_same(upkeep.sales().collect(), plain.sales().collect())


def test_a_day_may_leave_no_sales(spark):
    lake = Lake.fresh(spark)
    upkeep = kpi_upkeep.SalesKpiUpkeep(lake)
    upkeep.start(silver.clean_sales(spark.createDataFrame([line("a", 1)], SCHEMA)))
    uploads = spark.createDataFrame([line("a", 2, quantity=0), line("b", 3)], SCHEMA)
    upkeep.run(uploads, until=dt.date(2025, 5, 2))
    assert lake.read("gold", "sales_kpis").collect() == []
    upkeep.run(uploads)
    assert_same(lake.read("gold", "sales_kpis").collect(), [("Metro", "Deli", 10.0, 1)])


def test_waiting_days_are_worked_out_in_one_pass(spark, small, monkeypatch):
    sales, uploads = small
    write, written = Lake.write, []

    def counted(self, df, layer, table, *args):
        written.append(table)
        return write(self, df, layer, table, *args)

    upkeep = kpi_upkeep.SalesKpiUpkeep(Lake.fresh(spark))
    upkeep.start(sales)
    monkeypatch.setattr(Lake, "write", counted)
    assert upkeep.run(uploads).select("batch_date").distinct().count() == 4
    assert sorted(written) == ["sales_changes", "sales_kpi_history"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_day_equals_kpis_computed_anew(spark, scale):
    data_dir = os.path.join(tables_root(), scale)
    got = kpi_upkeep.incremental_gold_kpis_job(spark, data_dir).collect()
    uploads = ingest_pos_feed_files(feeds.feed_lines(spark, data_dir), Lake.fresh(spark))
    clean = silver.silver_sales(spark, data_dir)
    days = sorted({r.batch_date for r in got})
    assert days
    for day in (days[0], days[len(days) // 2], days[-1]):
        table = upsert_corrections(clean, uploads.where(F.to_date("received_at") <= F.lit(day)))
        fresh = {(r.region, r.category): tuple(r) for r in gold.sales_kpis(table).collect()}
        rows = [r for r in got if r.batch_date == day]
        assert_same([tuple(r)[1:] for r in rows],
                    [fresh.get((r.region, r.category), (r.region, r.category, None, 0)) for r in rows])
