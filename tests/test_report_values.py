"""Values of reports and loads that no SQL statement covers."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerlark.operators.documents import stage_rows
from ledgerlark.operators.merge import merge_rows
from ledgerlark.plans import expense_sync, reports
from ledgerlark.plans.expense_sync import expense_backfill, expense_spec, read_documents
from ledgerlark.plans.sheets import LOADS, run_load
from ledgerlark.schemas import EXPENSE_COLUMNS, EXPENSE_DOC
from ledgerlark.sources.tables import read_table
from ledgerlark.streaming.sheets import stream_sheet_loads

RUN = "2027-01-01"


def people(spark, folder):
    return {r.user_id: (r.group_id, r.person) for r in read_table(spark, folder, "members").collect()}


def reported(frame, columns):
    return {(r.group_id, r.person, r.month_date, c): r[c] for r in frame.collect() for c in columns if r[c] is not None}


def test_spending_groups(spark, tiny):
    expected, members = defaultdict(float), people(spark, tiny)
    for r in reports.stage_expense_rows(spark, tiny).collect():
        if r.user_id in members and r.owed_share_cad is not None:
            kind = ("holiday" if r.cat_name_new == "Holiday" else
                    {"Dining out": "dining_out", "Groceries": "groceries"}.get(r.subcat_name, "other"))
            expected[*members[r.user_id], r.date.date().replace(day=1), f"amount_ty_{kind}"] += r.owed_share_cad
    found = reported(reports.monthly_grouped_spending(spark, tiny), [f"amount_ty_{k}" for k in ("dining_out", "groceries", "other", "holiday")])
    assert found == pytest.approx(dict(expected))


def test_income_is_converted_at_the_rate_of_its_month(spark, tiny):
    rates = {(r.currency, r.date): r.rate for r in read_table(spark, tiny, "fx_daily").collect()}
    months = {(r.group_id, r.month_date) for r in reports.monthly_income(spark, tiny).collect()}
    members, expected = set(people(spark, tiny).values()), defaultdict(float)
    for r in read_table(spark, tiny, "income_fact").where("date_dt is not null and amount is not null").collect():
        month = r.date_dt.date().replace(day=1)
        rate = 1.0 if r.currency == "CAD" else rates.get((r.currency, month))
        if rate is not None and (r.group_id, r.person) in members and (r.group_id, month) in months:
            expected[r.group_id, r.person, month, "income_amount_ty"] += float(r.amount) / rate
    assert reported(reports.monthly_income_converted(spark, tiny), ["income_amount_ty"]) == pytest.approx(dict(expected))


def test_backfill_equals_one_merge_of_every_document(spark, tiny):
    stage = stage_rows(read_documents(spark, tiny), read_table(spark, tiny, "members"))
    merged = merge_rows(read_table(spark, tiny, "expense_fact"), stage, expense_spec(), RUN)
    rows = lambda frame: sorted(map(str, frame.select(EXPENSE_COLUMNS).collect()))
    assert rows(expense_backfill(spark, tiny, RUN)) == rows(merged)


def test_backfill_loads_all_quarters_in_one_pass(spark, tmp_path, monkeypatch):
    # made-up expense: its newest version lies in an earlier quarter; another document comes twice, and one has no date
    document = lambda i, date, updated, cost: (i, 1, date, "2024-01-01T00:00:00Z", updated, None, "tea", None, None, cost, "CAD",
                                               (11, "Dining out"), [(10, "n", None, "0.00", cost, cost), (None, "n", None, "0.00", cost, cost)])
    docs = [document(1, "2024-08-05T00:00:00Z", "2024-08-06T00:00:00Z", "1.00"), document(1, "2024-02-05T00:00:00Z", "2024-09-01T00:00:00Z", "2.00"),
            *[document(2, "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", "3.00")] * 2, document(3, None, "2025-01-02T00:00:00Z", "4.00")]
    spark.createDataFrame(docs, EXPENSE_DOC).write.parquet(str(tmp_path / "expense_docs.parquet"))
    spark.createDataFrame([(1, "Home")], "group_id long, group_name string").write.parquet(str(tmp_path / "members.parquet"))
    written, write = [], expense_sync.write_counted
    monkeypatch.setattr(expense_sync, "write_counted", lambda rows, path, *more, **named: written.append(path) or write(rows, path, *more, **named))
    result = expense_backfill(spark, str(tmp_path), RUN, str(tmp_path / "w"))
    assert sorted((r.exp_id, r.user_id or 0, str(r.exp_cost)) for r in result.collect()) == [(1, 0, "2.00"), (1, 10, "2.00"), (2, 0, "3.00"), (2, 10, "3.00")]
    assert written == [f"{tmp_path}/w/expense_backfill_stage"]
    assert spark.read.parquet(written[0]).isEmpty() and spark.read.parquet(f"{tmp_path}/w/expense_stage").isEmpty()


def test_sheet_stream_equals_the_three_loads(spark, tiny, tmp_path):
    columns = ["group_id", "date_dt", "source", "category", "person", "amount", "currency", "process", "etl_insert_dt", "etl_update_dt"]
    streamed = stream_sheet_loads(spark, tiny, RUN, str(tmp_path))
    for load in LOADS:
        rows = lambda frame: sorted(map(str, frame.select(columns).collect()))
        assert rows(streamed.where(streamed.fact == load.sheet)) == rows(run_load(spark, tiny, load, RUN))
