import random
import re
from decimal import Decimal

import pytest

from ledgerlark.operators.entries import RuleError, allocate, clean_descriptions, post_documents, validate_batches
from ledgerlark.operators.dimensions import category_dimension

RULES = "rule_id long, kind string, rule_order int, pattern string, replacement string"
ENTRY = ("row_id long, group_id long, date string, bank_description string, description string, code string, "
         "details string, category string, cost string, currency string, who_paid string, share string, split string")
MEMBERS = "group_id long, user_id long, slot int, person string, first_name string, last_name string, hint string, group_name string"


def entries(spark, rows):
    full = [tuple(list(r) + [None] * (13 - len(r))) for r in rows]
    return spark.createDataFrame(full, ENTRY)


def members(spark):
    # Made-up household for the tests.
    return spark.createDataFrame([(1, 10, 0, "ann_10", "Ann", "X", "A", "Home"),
                                  (1, 11, 1, "bo_11", "Bo", None, "B", "Home")], MEMBERS)


def test_cleaning_examples(spark):
    rules = spark.createDataFrame([
        (1, "rewrite", 1, "amz", "Shop One"), (2, "rewrite", 2, "shop", None),
        (3, "remove", 1, "pos ", None), (4, "acronym", 1, "bbq", None)], RULES)
    e = entries(spark, [(1, 1, "d", "AMZ 12"), (2, 1, "d", "POS JOE'S/BBQ  HUT"), (3, 1, "d", "O'SHEA 7ELEVEN"),
                        (4, 1, "d", None)])
    got = {r["row_id"]: r["description"] for r in clean_descriptions(e, rules).collect()}
    assert got == {1: "Shop", 2: "Joe's BBQ Hut", 3: "O'shea 7Eleven", 4: ""}


def apply_in_order(text, rewrites, removes):
    """The ordered rules by definition."""
    for pattern, new in rewrites:
        if re.search(pattern, text, re.IGNORECASE):
            text = new if new is not None else pattern
    for pattern in removes:
        text = re.sub(re.escape(pattern), "", text, flags=re.IGNORECASE)
    return " ".join(text.split()).title()


@pytest.mark.parametrize("n", [20, 1200])
def test_long_rule_lists_equal_ordered_rules(spark, n):
    pick = random.Random(n)
    word = lambda: "".join(pick.choices("abc", k=4 if n > 100 else 2))
    rewrites = [(word(), pick.choice([None, word(), f"{word()} {word()}"])) for _ in range(n)]
    removes = [word()[:3] for _ in range(n // 4)]
    rules = [(i, "rewrite", i, *rule) for i, rule in enumerate(rewrites)] + [(n + i, "remove", i, p, None) for i, p in enumerate(removes)]
    texts = [f"{word()}{word()} xyz {word()}" if i % 3 else f"zz {i}" for i in range(60)]
    cleaned = clean_descriptions(entries(spark, [(i, 1, "d", text) for i, text in enumerate(texts)]), spark.createDataFrame(rules, RULES))
    assert {r["row_id"]: r["description"] for r in cleaned.collect()} == {
        i: apply_in_order(text, rewrites, removes) for i, text in enumerate(texts)}


def test_bad_rule_fails_before_running(spark):
    rules = spark.createDataFrame([(1, "rewrite", 1, "caf(e", "Cafe")], RULES)
    with pytest.raises(RuleError):
        clean_descriptions(entries(spark, [(1, 1, "d", "x")]), rules).collect()


def test_allocation_cases(spark):
    e = entries(spark, [
        (1, 1, "2026-12-01", None, "a", None, None, "c", "0.25", "CAD", "Both", "Split", None),
        (2, 1, "2026-12-01", None, "a", None, None, "c", "1,200.00", "CAD", "Ann", "Split", "70-20"),
        (3, 1, "2026-12-01", None, "a", None, None, "c", "10", "CAD", "Bo", "Just Ann", None),
        (4, 1, "2026-12-01", None, "a", None, None, "c", "10", "CAD", "Cy", "Split", None),
        (5, 1, "2026-12-01", None, "a", None, None, "c", "10", "CAD", "Ann", "Half", None),
        (6, 1, "2026-12-01", None, "a", None, None, "c", "10", "CAD", "Ann", "Split", "x-y"),
        (7, 1, "2026-12-01", None, "a", None, None, "c", "$10", "CAD", "Ann", "Split", None),
        (8, 1, None, None, "a", None, None, "c", "10", "CAD", "Ann", "Split", None),
    ])
    got = {r["row_id"]: r for r in allocate(e, members(spark)).collect()}
    d = Decimal
    assert (got[1]["paid_0"], got[1]["paid_1"], got[1]["owed_0"], got[1]["owed_1"]) == (d("0.12"), d("0.13"), d("0.12"), d("0.13"))
    assert (got[2]["paid_0"], got[2]["paid_1"], got[2]["owed_0"], got[2]["owed_1"]) == (d("1200.00"), d("0.00"), d("840.00"), d("360.00"))
    assert (got[3]["paid_1"], got[3]["owed_0"], got[3]["owed_1"]) == (d("10.00"), d("10.00"), d("0.00"))
    assert [got[i]["status"] for i in (4, 5, 6, 7)] == ["unknown_payer", "unknown_share", "bad_split", "bad_cost"]
    assert got[4]["paid_0"] is None and 8 not in got
    for r in got.values():
        if r["status"] == "ok":
            cost = r["paid_0"] + r["paid_1"]
            assert cost == r["owed_0"] + r["owed_1"]


def test_validation_and_posting(spark):
    tree = spark.createDataFrame([(1, "Food", [(11, "Cafe")])], "id long, name string, subcategories array<struct<id:long,name:string>>")
    e = entries(spark, [
        (1, 1, "2026-12-01", None, "Tea", "pub.", "hot", "Food: Cafe", "4.00", "CAD", "Ann", "Split", None),
        (2, 1, "01/12/2026", None, "Tea", None, None, "Food: Bar", "4.00", "CAD", "Ann", "Split", None),
        (3, 1, "junk", None, "Tea", None, None, "Food: Cafe", "4.00", "CAD", "Ann", "Split", None),
        (4, 2, "2026-12-01", None, None, None, None, "Food: Cafe", "4.00", "CAD", "Ann", "Split", None),
    ])
    v = {(r["group_id"], r["column_name"]): r for r in validate_batches(e).collect()}
    assert v[(2, "description")]["null_rows"] == 1 and not v[(2, "cost")]["batch_ok"]
    assert v[(1, "cost")]["batch_ok"]
    out = {r["row_id"]: r for r in post_documents(e, members(spark), category_dimension(tree)).collect()}
    assert out[1]["status"] == "ok" and out[1]["details"] == "hot pub." and out[1]["subcat_id"] == 11
    assert [u["user_id"] for u in out[1]["users"]] == [10, 11]
    assert out[2]["status"] == "unknown_category" and out[3]["status"] == "bad_date"
    assert out[4]["status"] == "batch_failed" and out[4]["users"] is None
