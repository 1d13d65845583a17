"""Filling, checking and posting entries, and a categoriser that follows its data."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerlark.operators.entries import clean_descriptions
from ledgerlark.plans import categoriser, entries
from ledgerlark.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def copy(spark, tiny, tmp_path_factory):
    """The tables of these jobs in a folder whose contents a test may change."""
    folder = str(tmp_path_factory.mktemp("ledger"))
    for name in ("expense_fact", "category_tree", "fx_daily", "entry_rows", "members", "cleaning_rules"):
        read_table(spark, tiny, name).write.parquet(table_path(folder, name))
    return folder


def test_import_fills_blank_cells_only(spark, copy, tmp_path):
    out = {r.row_id: r for r in entries.import_bank_entries(spark, copy, str(tmp_path)).collect()}
    given = {r.row_id: r for r in read_table(spark, copy, "entry_rows").where("date is not null").collect()}
    assert set(out) == set(given)
    cleaned = {r.row_id: r.description for r in entries.clean_bank_descriptions(spark, copy).collect()}
    usual = {r.exp_desc: r.label for r in categoriser.most_frequent_category(spark, copy).collect()}
    sources = set()
    for i, row in given.items():
        assert out[i].description == (row.description if row.description is not None else cleaned[i] or None)
        text = None if out[i].description is None else f"{out[i].description} {row.code or ''}".strip(" ")
        sources.add(out[i].category_source)
        if row.category is not None:
            assert (out[i].category, out[i].category_source, out[i].confidence) == (row.category, "sheet", None)
        elif text is None:
            assert (out[i].category, out[i].category_source, out[i].confidence) == (None, None, None)
        elif text in usual:
            assert (out[i].category, out[i].category_source, out[i].confidence) == (usual[text], "history", 1.0)
        else:
            assert out[i].category_source == "model" and 0 < out[i].confidence <= 1
    assert {"sheet", "history"} <= sources
    required = ("category", "currency", "description", "who_paid", "cost", "share")
    refused = {row.group_id for i, row in given.items() if any((out[i] if c in out[i] else row)[c] is None for c in required[:1] + required[2:3])
               or any(row[c] is None for c in required if c not in ("category", "description"))}
    assert all((out[i].status == "batch_failed") == (row.group_id in refused) for i, row in given.items())
    posted = [json.loads(line) for name in os.listdir(tmp_path / "entry_outbox" / "documents") if name.endswith(".json")
              for line in open(tmp_path / "entry_outbox" / "documents" / name)]
    assert {d["row_id"] for d in posted} == {i for i, row in out.items() if row.status == "ok"}


def test_cleaned_texts_are_not_broadcast(spark, copy):
    cleaned = clean_descriptions(read_table(spark, copy, "entry_rows"), read_table(spark, copy, "cleaning_rules"))
    assert "Broadcast" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_scores_follow_changed_labels(spark, copy):
    scores = lambda: {r.text: r.category for r in categoriser.score_descriptions(spark, copy).collect()}
    before = scores()
    path = categoriser.model_path(spark, copy)
    trained = os.path.getmtime(f"{path}/fingerprint/_SUCCESS")
    assert scores() == before and os.path.getmtime(f"{path}/fingerprint/_SUCCESS") == trained  # not trained again
    only = read_table(spark, copy, "category_tree").select("id", "name", F.slice("subcategories", 1, 1).alias("subcategories"))
    first = only.where(F.size("subcategories") > 0).orderBy("id").limit(2).collect()
    ids = [row.subcategories[0].id for row in first]
    changed = read_table(spark, copy, "expense_fact").withColumn("subcat_id", F.when(F.length("exp_desc") % 2 == 0, ids[0]).otherwise(ids[1]))
    changed.checkpoint().write.mode("overwrite").parquet(table_path(copy, "expense_fact"))
    after = scores()
    assert set(after) == set(before) and after != before
    assert set(after.values()) <= {f"{row.name}: {row.subcategories[0].name}" for row in first}
