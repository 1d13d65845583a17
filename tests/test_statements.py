"""Statements, returns and category reviews against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerlark.operators.dimensions import category_dimension
from ledgerlark.operators.edits import checked_edits
from ledgerlark.plans import categoriser, reports
from ledgerlark.sources.tables import read_table


def test_statement_runs_up_to_the_open_balance(spark, tiny):
    lines = defaultdict(list)
    for r in reports.member_statement(spark, tiny).collect():
        lines[r.group_id, r.user_id, r.exp_currency].append(r)
    for rows in lines.values():
        rows.sort(key=lambda r: r.line_no)
        assert [r.line_no for r in rows] == [*range(1, len(rows) + 1)]
        assert [(r.date_dt, r.exp_id) for r in rows] == sorted((r.date_dt, r.exp_id) for r in rows)
        running = 0
        for r in rows:
            running += r.paid - r.owed
            assert r.balance == running
    assert {key: rows[-1].balance for key, rows in lines.items()} == {
        (r.group_id, r.user_id, r.exp_currency): r.balance for r in reports.settle_up(spark, tiny).collect()}


def test_reviewed_categories_are_usable_edits(spark, tiny, tmp_path):
    found = {(r.exp_id, r.exp_desc, r.label): (r.new_cat, r.usual_share) for r in categoriser.review_categories(spark, tiny, str(tmp_path)).collect()}
    labels = {r.subcat_id: r.cat_name_subcat_name for r in category_dimension(read_table(spark, tiny, "category_tree")).collect()}
    rows = [(r.exp_id, r.exp_desc, labels[r.subcat_id]) for r in reports.stage_expense_rows(spark, tiny).collect()
            if r.exp_desc is not None and r.subcat_id in labels]
    counts = defaultdict(Counter)
    for _, desc, label in rows:
        counts[desc][label] += 1
    expected = {}
    for i, desc, label in rows:
        (usual, n), total = counts[desc].most_common(1)[0], counts[desc].total()
        if 2 * n > total and label != usual:
            expected[i, desc, label] = (usual, n / total)
    assert found == expected and found
    edits = read_table(spark, str(tmp_path), "expense_edits")
    assert edits.schema.names == read_table(spark, tiny, "expense_edits").schema.names
    checked = checked_edits(edits, read_table(spark, tiny, "expense_fact"), category_dimension(read_table(spark, tiny, "category_tree")))
    assert {int(r.exp_id) for r in checked.where("reject_reason is null").collect()} == {i for i, _, _ in expected}
