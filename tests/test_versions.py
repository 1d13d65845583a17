"""Facts stored by month: a small load writes little and changes nothing else."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlark.operators.documents import stage_rows
from ledgerlark.operators.merge import merge_rows
from ledgerlark.plans.expense_sync import expense_spec, merge_into_fact, stored_expenses, sync_expense_changes, windowed_stage
from ledgerlark.plans.refresh import daily_refresh
from ledgerlark.plans.reports import overview_of, stored_totals
from ledgerlark.schemas import EXPENSE_COLUMNS, EXPENSE_DOC, EXPENSE_FACT
from ledgerlark.sources.tables import read_table

RUN = "2027-01-01"


def rows(frame):
    return sorted(map(str, frame.select(EXPENSE_COLUMNS).collect()))


def document(i, date, updated, cost="10.00"):
    # made-up expense
    return (i, 1, f"{date}T00:00:00Z", f"{date}T00:00:00Z", updated, None, "tea", None, None, cost, "CAD", (11, "Dining out"), [(10, "n", None, "0.00", cost, cost)])


def test_load_writes_only_changed_months(spark, tmp_path):
    members = spark.createDataFrame([(1, "Home")], "group_id long, group_name string")
    fact = stored_expenses(spark, str(tmp_path), str(tmp_path / "w"))
    merge = lambda *docs: merge_into_fact(stage_rows(spark.createDataFrame([*docs], EXPENSE_DOC), members), fact, RUN)
    written = lambda version: sorted(name for name in os.listdir(tmp_path / "w/expense_fact/rows" / f"version={version}") if name.startswith("month"))
    merge(document(1, "2024-01-05", "2024-01-06T00:00:00Z"), document(2, "2024-02-05", "2024-02-06T00:00:00Z"), document(3, "2024-03-05", "2024-03-06T00:00:00Z"))
    assert written(1) == ["month=2024-01", "month=2024-02", "month=2024-03"]
    merge(document(2, "2024-03-07", "2024-04-01T00:00:00Z"))  # moves to another month and leaves its own empty
    assert written(2) == ["month=2024-03"]
    assert sorted((r.exp_id, r.date_dt.month) for r in fact.read().collect()) == [(1, 1), (2, 3), (3, 3)]
    assert fact.read(["2024-02"]).count() == 0 and fact.read(["2024-03"]).count() == 2
    merge(document(2, "2024-03-07", "2024-04-01T00:00:00Z"))  # a replay changes nothing
    assert fact.next_version() == 3


def test_given_table_is_opened_only_for_months_that_no_version_has(spark, tmp_path):
    days = ["2024-01-05", "2024-02-05", "2024-02-05", None]  # made-up rows, one twice and one without a date
    given = spark.createDataFrame([(1, day) for day in days], "exp_id long, day string")
    columns = [F.col("exp_id") if f.name == "exp_id" else F.col("day").cast(f.dataType).alias(f.name) if f.name == "date_dt"
               else F.lit(None).cast(f.dataType).alias(f.name) for f in EXPENSE_FACT.fields]
    given.select(columns).write.parquet(str(tmp_path / "expense_fact.parquet"))
    open_fact = lambda: stored_expenses(spark, str(tmp_path), str(tmp_path / "w"))
    opened = lambda frame: any("expense_fact.parquet" in path for path in frame.inputFiles())
    before = rows(open_fact().read())
    for months, left in ((["2024-01", "2024-02"], True), (["none"], False)):
        open_fact().store(open_fact().read(months), months)
        assert rows(open_fact().read()) == before and opened(open_fact().read()) == left
        assert not opened(open_fact().read(["2024-02"])) and open_fact().read(["2024-02"]).count() == 2
    assert open_fact().months() == ["2024-01", "2024-02", "none"]


def test_stored_sync_equals_one_merge(spark, tiny, tmp_path):
    fact = read_table(spark, tiny, "expense_fact")
    expected = rows(merge_rows(fact, windowed_stage(spark, tiny, fact, RUN), expense_spec(), RUN))
    assert rows(sync_expense_changes(spark, tiny, RUN, warehouse=str(tmp_path))) == expected
    assert rows(sync_expense_changes(spark, tiny, RUN, warehouse=str(tmp_path))) == expected


def test_overview_follows_late_edits(spark, tiny, tmp_path):
    def close(a, b):
        return a == b or isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1e-6

    by_key = lambda frame: {(r.group_id, r.person, r.month_date): r for r in frame.collect()}
    daily_refresh(spark, tiny, warehouse=str(tmp_path)).count()
    fact = stored_expenses(spark, tiny, str(tmp_path))
    totals = lambda: {int(name.split("=")[1]): os.listdir(tmp_path / "expense_month_totals/rows" / name)
                      for name in os.listdir(tmp_path / "expense_month_totals/rows") if "=" in name}
    before = totals()
    late = fact.read().where("deleted_dt is null").orderBy("date_dt", "exp_id", "user_id").limit(1).selectExpr(
        "* except (exp_cost, owed_share, updated_dt)", "exp_cost + 100 as exp_cost", "cast(owed_share + 100 as decimal(18,2)) as owed_share",
        "timestamp_ntz'2027-01-03 00:00:00' as updated_dt").withColumn("exp_cost", F.col("exp_cost").cast("decimal(18,2)"))
    merge_into_fact(late.select(EXPENSE_COLUMNS), fact, RUN)
    income, balances = (read_table(spark, tiny, name) for name in ("income_fact", "balance_fact"))
    kept = by_key(overview_of(spark, tiny, fact.read(), income, balances, totals=stored_totals(fact)))
    rebuilt = by_key(overview_of(spark, tiny, fact.read(), income, balances))
    assert kept.keys() == rebuilt.keys()
    assert all(close(a, b) for key in kept for a, b in zip(kept[key], rebuilt[key]))
    added, = totals().keys() - before.keys()
    assert len([name for name in totals()[added] if name.startswith("month=")]) == 1
