import datetime as dt
from decimal import Decimal

from ledgerlark.operators import documents as docs_op
from ledgerlark.operators import edits as ed
from ledgerlark.operators.dimensions import category_dimension
from ledgerlark.operators.quality import source_freshness
from ledgerlark.schemas import EXPENSE_DOC, EXPENSE_FACT

MEMBERS = "group_id long, user_id long, slot int, person string, first_name string, last_name string, hint string, group_name string"
EDITS = ("row_id long, exp_id string, delete_flag string, new_desc string, new_details string, new_cost string, "
         "new_paid_0 string, new_owed_0 string, new_paid_1 string, new_owed_1 string, new_cat string, new_currency string")
WHEN = "2027-01-02 00:00:00"


def fact(spark):
    d = dt.datetime(2024, 1, 5)
    rows = []
    for e in (1, 2, 3):
        for u, p, o in ((10, "10.00", "5.00"), (11, "0.00", "5.00")):
            rows.append((e, d, 11, "Cafe", f"desc{e}", None, None, "Home", 1, Decimal("10.00"), "CAD", u, "n", None,
                         Decimal(p) - Decimal(o), Decimal(p), Decimal(o), None, d, d, d.date(), d.date()))
    return spark.createDataFrame(rows, EXPENSE_FACT)


def test_bulk_edits(spark):
    tree = spark.createDataFrame([(1, "Food", [(11, "Cafe"), (12, "Bar")])],
                                 "id long, name string, subcategories array<struct<id:long,name:string>>")
    members = spark.createDataFrame([(1, 10, 0, "ann", "Ann", None, "A", "Home"),
                                     (1, 11, 1, "bo", "Bo", None, "B", "Home")], MEMBERS)
    edits = spark.createDataFrame([
        (1, " 1 ", "yes", "new", None, None, None, None, None, None, None, None),
        (2, "2", "no", "first", None, "20.00", "20", "10", "0", "10", "Food: Bar", None),
        (3, "2", None, "second", None, None, None, None, None, None, None, "GBP"),
        (4, "3", None, None, None, "5", "5", None, None, None, None, None),
        (5, "99", "yes", None, None, None, None, None, None, None, None, None),
        (6, "x", None, "y", None, None, None, None, None, None, "Food: Nope", None),
    ], EDITS)
    cats = category_dimension(tree)
    checked = ed.checked_edits(edits, fact(spark), cats)
    reasons = {r["row_id"]: r["reject_reason"] for r in checked.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "incomplete_shares", 5: "unknown_expense", 6: "unknown_expense"}
    plan = ed.edit_plan(checked.where("reject_reason IS NULL"))
    out = {(r["exp_id"], r["user_id"]): r for r in ed.apply_edits(fact(spark), plan, members, WHEN).collect()}
    assert len(out) == 6
    assert out[(1, 10)]["deleted_dt"] == dt.datetime(2027, 1, 2) and out[(1, 10)]["exp_desc"] == "desc1"
    e2 = out[(2, 10)]
    assert (e2["exp_desc"], e2["exp_currency"], e2["subcat_id"], e2["subcat_name"]) == ("second", "GBP", 12, "Bar")
    assert (e2["exp_cost"], e2["paid_share"], e2["owed_share"], e2["net_balance"]) == (
        Decimal("20.00"), Decimal("20.00"), Decimal("10.00"), Decimal("10.00"))
    assert out[(2, 11)]["net_balance"] == Decimal("-10.00")
    assert out[(3, 10)]["updated_dt"] == dt.datetime(2024, 1, 5)


def test_checks_need_only_the_expenses_that_edits_name(spark):
    edits = spark.createDataFrame([(n, exp_id, "yes", *[None] * 9) for n, exp_id in enumerate((" 1 ", "1", "99", "x", None))], EDITS)
    cats = spark.createDataFrame([], "cat_name_subcat_name string, subcat_id long, subcat_name string")
    named = ed.named_expenses(edits, fact(spark).union(fact(spark)))
    assert [(r.exp_id, r.date_dt) for r in named.collect()] == [(1, dt.datetime(2024, 1, 5))]
    reasons = lambda known: {r.row_id: r.reject_reason for r in ed.checked_edits(edits, known, cats).collect()}
    assert reasons(named) == reasons(fact(spark)) == {0: None, 1: None, **dict.fromkeys((2, 3, 4), "unknown_expense")}


def test_share_mismatch_and_history(spark):
    def doc(i, updated, cost, shares, deleted=None):
        return (i, 1, "2024-01-05T12:00:00Z", "2024-01-05T12:00:00Z", updated, deleted, "t", None, None, cost, "CAD",
                (11, "Cafe"), [(u, "n", None, "0.00", p, o) for u, p, o in shares])
    docs = spark.createDataFrame([
        doc(1, "2024-01-06T00:00:00Z", "10.00", [(10, "10.00", "5.00"), (11, "0.00", "5.01")]),
        doc(1, "2024-01-07T00:00:00Z", "10.00", [(10, "10.00", "5.00"), (11, "0.00", "5.00")]),
        doc(1, "2024-01-07T00:00:00Z", "10.00", [(10, "10.00", "5.00"), (11, "0.00", "5.00")]),
        doc(2, "2024-01-06T00:00:00Z", "3.00", []),
        doc(3, "2024-01-06T00:00:00Z", "4.00", [(10, "4.00", None)], deleted="2024-01-08T00:00:00Z"),
    ], EXPENSE_DOC)
    bad = {r["exp_id"]: r for r in docs_op.share_mismatches(docs).collect()}
    assert set(bad) == {2, 3} and bad[3]["owed_total"] == Decimal("0.00") and bad[3]["is_deleted"]
    hist = {(r["exp_id"], r["version_no"]): r for r in docs_op.version_history(docs).collect()}
    assert len(hist) == 4
    assert hist[(1, 1)]["valid_to"] == dt.datetime(2024, 1, 7) and hist[(1, 2)]["is_current"]


def test_freshness_statuses(spark):
    def loaded(*ts):
        return spark.createDataFrame([(t,) for t in ts], "loaded timestamp_ntz")
    out = {r["source_table"]: r for r in source_freshness({
        "fresh": loaded(dt.datetime(2026, 12, 31, 12)), "stale": loaded(dt.datetime(2026, 12, 30)),
        "old": loaded(dt.datetime(2026, 12, 20)), "empty": loaded(), "rates": loaded(dt.datetime(2026, 1, 1)),
    }, "2027-01-01 00:00:00", unchecked=("rates",)).collect()}
    assert out["fresh"]["status"] == "pass" and out["fresh"]["age_hours"] == 12.0
    assert out["stale"]["status"] == "warn" and out["old"]["status"] == "error"
    assert out["empty"]["status"] == "error" and out["empty"]["loaded_at"] is None
    assert out["rates"]["status"] is None
