"""Reading exported sheets: places, settings, headers, and what a load does with every row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerlark.operators.names import group_named, matched_names, typed_names
from ledgerlark.plans.names import extract_expenses
from ledgerlark.plans.questions import ask, category_breakdown
from ledgerlark.plans.reports import stage_expense_rows
from ledgerlark.plans.sheet_files import import_sheet_files
from ledgerlark.schemas import BALANCE_FACT, INCOME_FACT
from ledgerlark.sources.grids import read_grid, settings, table_below

MEMBERS = "group_id long, user_id long, slot int, person string, first_name string, last_name string, hint string, group_name string"


def test_grid_keeps_places(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("﻿key,1\n\nalone\nkey,2,more\n,nothing\nName,Note,Name\nx\n\n\" two\r\nlines, quoted \",ü\n".encode())
    (tmp_path / "b.csv").write_bytes(b"")
    grid = read_grid(spark, str(tmp_path))
    assert sorted((r.row_no, r.cells) for r in grid.collect()) == [
        (1, ["key", "1"]), (2, []), (3, ["alone"]), (4, ["key", "2", "more"]), (5, [None, "nothing"]),
        (6, ["Name", "Note", "Name"]), (7, ["x"]), (8, []), (9, [" two\r\nlines, quoted ", "ü"])]
    assert [r.settings for r in settings(grid, 1, 5).collect()] == [{"key": "2"}]
    below = table_below(grid, 6, ["Note", "Name", "Other"])
    assert sorted((r.row_no, r.Note, r.Name, r.Other) for r in below.collect()) == [
        (7, None, "x", None), (8, None, None, None), (9, "ü", " two\r\nlines, quoted ", None)]
    assert [r.row_no for r in table_below(grid, 6, ["Name"], last=7).collect()] == [7]


def sheet(group, name, header, *rows):
    return "\n".join([f"group_id,0\nsheet,{name}\nnote\n\ngroup_id,{group}", header, *rows]) + "\n"


def test_every_row_has_an_outcome(spark, tmp_path):
    day, audit = dt.datetime(2024, 1, 31), dt.date(2024, 2, 1)
    spark.createDataFrame([("i", day, "job", "pay", "ann", Decimal("10.00"), "CAD", None, audit, audit, 1)], INCOME_FACT).write.parquet(f"{tmp_path}/income_fact.parquet")
    spark.createDataFrame([("b", day, "bank", "chq", "cash", "ann", Decimal("10.00"), "CAD", None, audit, audit, 1)],
                          BALANCE_FACT).write.parquet(f"{tmp_path}/balance_fact.parquet")
    files = tmp_path / "files"
    files.mkdir()
    (files / "one.csv").write_text(sheet(1, "balances", "date_dt,source,product,category,person,amount,currency,process",
                                         "2024-01-31,bank,chq,cash,ann,10,CAD", "2024-02-29,bank,chq,cash,ann,\"1,000\",CAD", "",
                                         "2024-02-29,bank,sav,cash,ann", "junk,bank,chq,cash,ann,1", "2024-03-31,bank,,cash,ann,5,CAD"))
    (files / "two.csv").write_text(sheet(1, "income", "date_dt,source,category,person,amount,currency,process",
                                         "2024-01-31,job,pay,ann,12,CAD", "31/01/2024,job,pay,bo,12,CAD"))
    (files / "three.csv").write_text(sheet(2, "investments", "date_dt,source,product,category,person,amount,currency,process"))
    found = import_sheet_files(spark, str(tmp_path), str(files), warehouse=f"{tmp_path}/w").collect()
    assert {(r.sheet, r.row_no): r.outcome for r in found} == {
        ("balances", 7): "unchanged", ("balances", 8): "inserted", ("balances", 9): "dropped", ("balances", 10): "dropped",
        ("balances", 11): "rejected", ("balances", 12): "inserted", ("income", 7): "updated", ("income", 8): "inserted"}
    # only changed months are written
    months = lambda name: sorted(p.name for p in (tmp_path / "w" / name / "rows").glob("version=*/month=*"))
    assert months("balance_fact") == ["month=2024-02", "month=2024-03"] and months("income_fact") == ["month=2024-01"]
    assert not (tmp_path / "w" / "invest_fact").exists()


def test_names_match_in_any_case(spark):
    # made-up members
    members = spark.createDataFrame([(1, 10, 0, "ann_10", "Ändré", None, "A", "Home"), (1, 11, 1, "bo_11", "ändré", None, "B", "Home"),
                                     (2, 12, 0, "ann_12", "Ann", None, "A", "HOME")], MEMBERS)
    entries = spark.createDataFrame([(1, "ÄNDRÉ", "Just ändré"), (1, "Both", "Split"), (1, "both", None), (2, " Ann", "Just "), (None, "Ann", None)],
                                    "group_id long, who_paid string, share string")
    sheets = spark.createDataFrame([(1, "BO_11"), (1, "BO_11"), (1, None)], "group_id long, person string")
    found = {(r.group_id, r.source, r.name): (r.user_id, r.exact, r.cells) for r in matched_names(typed_names(entries, sheets), members).collect()}
    assert found == {(1, "entry", "ÄNDRÉ"): (10, False, 1), (1, "entry", "ändré"): (10, False, 1), (1, "entry", "both"): (None, False, 1),
                     (2, "entry", " Ann"): (None, False, 1), (None, "entry", "Ann"): (None, False, 1), (1, "sheet", "BO_11"): (11, False, 2)}
    assert group_named(members, "hOmE").collect() == [(1,)]
    with pytest.raises(PySparkException, match="no group is named"):
        group_named(members, "away").collect()


def test_extract_cap_keeps_whole_expenses(spark, tiny):
    everything = extract_expenses(spark, tiny).collect()
    capped = extract_expenses(spark, tiny, limit=5).collect()
    latest = sorted({(r.date_dt, r.exp_id) for r in everything})[-5:]
    assert sorted(map(str, capped)) == sorted(str(r) for r in everything if (r.date_dt, r.exp_id) in latest)


def test_sql_questions(spark, tiny):
    people = {r.user_id: r.person for r in spark.read.parquet(f"{tiny}/members.parquet").collect()}
    expected = {}
    for r in stage_expense_rows(spark, tiny).collect():
        if r.user_id in people and 2022 <= r.date.year:
            for level, names in (("total", (None, None)), ("category", (r.cat_name_new, None)), ("subcategory", (r.cat_name_new, r.subcat_name_new))):
                row = expected.setdefault((r.group_id, people[r.user_id], r.date.year, level, *names), [0, 0.0])
                row[0], row[1] = row[0] + 1, row[1] + (r.owed_share_cad or 0)
    found = {tuple(r)[:6]: r for r in category_breakdown(spark, tiny, year_from=2022).collect()}
    assert found.keys() == expected.keys()
    assert all(r.rows == expected[key][0] and abs((r.amount or 0) - expected[key][1]) < 1e-6 for key, r in found.items())
    injected = ask(spark, tiny, "SELECT count(*) AS n FROM {members} WHERE person = :person", person="x' OR '1' = '1").first()
    assert injected.n == 0
