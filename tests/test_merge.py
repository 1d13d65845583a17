import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlark.operators import documents as docs_op
from ledgerlark.operators import sheets as sh
from ledgerlark.operators.merge import merge_counts, merge_rows, split_by_keys
from ledgerlark.plans import expense_sync
from ledgerlark.plans.expense_sync import expense_spec, merge_into_fact, stored_expenses
from ledgerlark.schemas import BALANCE_FACT, EXPENSE_COLUMNS, EXPENSE_DOC, EXPENSE_FACT, EXPENSE_KEYS, INCOME_FACT
from ledgerlark.sources.versions import completed
from ledgerlark.streaming import expense_feed as expense_stream

MEMBERS = "group_id long, user_id long, slot int, person string, first_name string, last_name string, hint string, group_name string"
RUN = "2027-01-01"


def doc(i, updated, cost="10.00", deleted=None, details=None, users=((10, "5.00", "5.00"), (11, "5.00", "5.00"))):
    return (i, 1, "2024-01-05T12:00:00Z", "2024-01-05T12:00:00Z", updated, deleted, "tea", details, None, cost, "CAD",
            (11, "Dining out"), [(u, "n", None, "0.00", p, o) for u, p, o in users])


def members(spark):
    # Made-up household for the tests.
    return spark.createDataFrame([(1, 10, 0, "ann", "Ann", None, "A", "Home"),
                                  (1, 11, 1, "bo", "Bo", None, "B", "Home")], MEMBERS)


def empty_fact(spark):
    return spark.createDataFrame([], EXPENSE_FACT)


def test_expense_merge_guard_and_change_tests(spark):
    d1 = spark.createDataFrame([doc(1, "2024-01-06T00:00:00Z")], EXPENSE_DOC)
    fact = merge_rows(empty_fact(spark), docs_op.stage_rows(d1, members(spark)), expense_spec(), RUN).select(*EXPENSE_COLUMNS)
    assert fact.count() == 2 and fact.where(F.col("etl_insert_dt") == dt.date(2027, 1, 1)).count() == 2
    # a newer version that only fills a null field: a real change because updated_dt moves
    newer = spark.createDataFrame([doc(1, "2024-02-01T00:00:00Z", details="note")], EXPENSE_DOC)
    # an older version must never win
    older = spark.createDataFrame([doc(1, "2023-12-01T00:00:00Z", cost="99.00")], EXPENSE_DOC)
    for strategy in ("broadcast", "shuffle"):
        out = merge_rows(fact, docs_op.stage_rows(newer.union(older), members(spark)), expense_spec(), RUN, strategy)
        rows = out.collect()
        assert len(rows) == 2 and all(r["exp_details"] == "note" and r["merge_action"] == "updated" for r in rows)
        out2 = merge_rows(fact, docs_op.stage_rows(older, members(spark)), expense_spec(), RUN, strategy)
        assert {r["merge_action"] for r in out2.collect()} == {"kept"}


def test_a_large_stage_is_joined_only_with_rows_that_it_can_match(spark):
    fact = spark.range(4000).selectExpr("if(id = 7, null, id) as exp_id", "id % 2 as user_id")
    stage = spark.range(0, 6000, 200).selectExpr("cast(id as int) as exp_id", "0 as user_id").union(spark.sql("select null, 1"))
    for words, most in ((1 << 12, 100), (1, 4000)):
        possible, others = split_by_keys(fact, stage, EXPENSE_KEYS, words)
        assert possible.join(stage, EXPENSE_KEYS).count() == 20 and possible.count() <= most
        assert sorted(map(str, possible.union(others).collect())) == sorted(map(str, fact.collect()))


def test_null_only_change_needs_null_safe(spark):
    base = spark.createDataFrame([doc(1, "2024-01-06T00:00:00Z")], EXPENSE_DOC)
    fact = merge_rows(empty_fact(spark), docs_op.stage_rows(base, members(spark)), expense_spec(), RUN).select(*EXPENSE_COLUMNS)
    same_time = spark.createDataFrame([doc(1, "2024-01-06T00:00:00Z", deleted="2024-01-07T00:00:00Z")], EXPENSE_DOC)
    stage = docs_op.stage_rows(same_time, members(spark))
    plain = merge_rows(fact, stage, expense_spec(False), RUN)
    safe = merge_rows(fact, stage, expense_spec(True), RUN)
    assert {r["merge_action"] for r in plain.collect()} == {"kept"}
    assert {r["merge_action"] for r in safe.collect()} == {"updated"}
    counts = {r["action"]: (r["rows"], r["fact_rows_updated"]) for r in merge_counts(plain, stage, EXPENSE_KEYS).collect()}
    assert counts == {"inserted": (0, None), "updated": (0, 0), "unchanged": (2, None)}


def test_sheet_merge_null_keys_always_insert(spark):
    rows = spark.createDataFrame([
        (1, 1, "balances", "2024-01-01", "bank", None, "cash", "ann", "1,000.00", "CAD", None),
        (2, 1, "balances", "2024-01-01", "bank", "sav", "cash", "ann", "5", "CAD", None),
        (3, 1, "balances", "2024-01-01", "bank", "sav", "cash", "ann", "6", "CAD", None),
        (4, 1, "balances", "junk", "bank", "chq", "cash", "ann", "6", "CAD", None),
        (5, 1, "balances", "2024-01-01", "bank", "chq", "cash", "ann", None, "CAD", None),
    ], "row_id long, group_id long, sheet string, date_dt string, source string, product string, category string, "
       "person string, amount string, currency string, process string")
    p = sh.parse_sheet(rows, "balances", sh.BALANCE_KEYS, True)
    reasons = {r["row_id"]: r["reject_reason"] for r in p.collect()}
    assert reasons == {1: None, 2: "duplicate_key", 3: "duplicate_key", 4: "bad_date"}
    stage = sh.stage_of(p, [f.name for f in BALANCE_FACT.fields])
    fact = spark.createDataFrame([], BALANCE_FACT)
    once = merge_rows(fact, stage, sh.balance_spec("load 1"), RUN).drop("merge_action")
    twice = merge_rows(once, stage, sh.balance_spec("load 2"), RUN)
    assert twice.count() == 2 and twice.select("id").distinct().count() == 2
    retried = merge_rows(fact, stage, sh.balance_spec("load 1"), RUN)
    assert retried.select("id").collect() == once.select("id").collect()


def test_income_tracks_process_only_null_safe(spark):
    fact = spark.createDataFrame([("x", dt.datetime(2024, 1, 1), "job", "pay", "ann", Decimal("1.00"), "CAD", None,
                                   dt.date(2024, 1, 2), dt.date(2024, 1, 2), 1)], INCOME_FACT)
    stage = fact.withColumn("process", F.lit("sheet")).withColumn("row_id", F.lit(9))
    plain = merge_rows(fact, stage, sh.income_spec(RUN), RUN).collect()
    safe = merge_rows(fact, stage, sh.income_spec(RUN, null_safe=True), RUN).collect()
    assert [r["merge_action"] for r in plain] == ["kept"] and [r["process"] for r in safe] == ["sheet"]


def test_stream_restart_equals_one_merge(spark):
    docs = [doc(1, "2024-01-06T00:00:00Z"), doc(1, "2024-03-01T00:00:00Z", cost="12.00",
                                                 users=((10, "12.00", "6.00"), (11, "0.00", "6.00"))),
            doc(2, "2024-01-06T00:00:00Z"), doc(2, "2024-02-01T00:00:00Z", deleted="2024-02-01T00:00:00Z"),
            doc(3, "2024-01-09T00:00:00Z", users=((10, "10.00", "10.00"),))]
    work = tempfile.mkdtemp(prefix="stream-test-")
    feed = os.path.join(work, "feed")
    # Late versions arrive first: files are landed newest-first, two at a time.
    order = [1, 3, 0, 4, 2]
    for n, i in enumerate(order):
        spark.createDataFrame([docs[i]], EXPENSE_DOC).write.mode("overwrite").parquet(f"{feed}/part={n}")
    batch = spark.read.parquet(f"{feed}/part=*")
    expected = merge_rows(empty_fact(spark), docs_op.stage_rows(batch.drop("part"), members(spark)),
                          expense_spec(), RUN).select(*EXPENSE_COLUMNS)
    job = os.path.join(work, "job")
    expense_stream.start(spark, f"{feed}/part=[0-2]/*.parquet", members(spark), job).awaitTermination()
    # restart on the same checkpoint with all files: only new files are read
    expense_stream.start(spark, f"{feed}/part=*/*.parquet", members(spark), job).awaitTermination()
    final = merge_into_fact(expense_stream.changes(spark, job), stored_expenses(spark, work, os.path.join(work, "warehouse")), RUN)
    assert len(completed(spark, f"{job}/log", "batch")) >= 2
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_merges_from_its_state_without_a_copy(spark, tmp_path, monkeypatch):
    spark.createDataFrame([doc(1, "2024-01-06T00:00:00Z"), doc(1, "2024-02-06T00:00:00Z", cost="12.00")], EXPENSE_DOC).coalesce(1).write.parquet(
        str(tmp_path / "expense_docs.parquet"))
    members(spark).write.parquet(str(tmp_path / "members.parquet"))
    written, write = [], expense_sync.write_counted
    monkeypatch.setattr(expense_sync, "write_counted", lambda rows, path, *more: written.append(path) or write(rows, path, *more))
    for _ in range(2):  # the second call finds no new documents
        fact = expense_stream.stream_expense_changes(spark, str(tmp_path), RUN, str(tmp_path / "job"), str(tmp_path / "w"))
        assert sorted((r.user_id, r.exp_cost) for r in fact.collect()) == [(10, Decimal("12.00")), (11, Decimal("12.00"))]
    assert not written and spark.read.parquet(f"{tmp_path}/w/expense_stage").isEmpty()


def test_merges_build_on_the_current_version(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-test-")
    stored = stored_expenses(spark, warehouse, warehouse)
    fact = stored.read
    assert fact().count() == 0  # empty when absent
    for changed, cost in (("2024-01-06T00:00:00Z", "10.00"), ("2024-02-06T00:00:00Z", "12.00")):
        docs = spark.createDataFrame([doc(1, changed, cost=cost)], EXPENSE_DOC)
        merge_into_fact(docs_op.stage_rows(docs, members(spark)), stored, RUN)
    assert fact().columns == EXPENSE_COLUMNS and {r["exp_cost"] for r in fact().collect()} == {Decimal("12.00")}
    counts = {r["action"]: r["rows"] for r in spark.read.parquet(f"{warehouse}/expense_fact_merge_counts").collect()}
    assert counts == {"inserted": 0, "updated": 2, "unchanged": 0}
    assert spark.read.parquet(f"{warehouse}/expense_stage").count() == 0


def test_sync_window_looks_back_seven_days(spark):
    from ledgerlark.plans.expense_sync import sync_window
    f = spark.createDataFrame([(dt.datetime(2024, 3, 10, 15),), (dt.datetime(2024, 1, 1),)], "updated_dt timestamp_ntz")
    assert sync_window(f, RUN) == ("2024-03-03 00:00:00", "2027-01-02 00:00:00")
    assert sync_window(f.limit(0), RUN) == (None, None)
    d = spark.createDataFrame([doc(1, "2024-03-02T23:59:59Z"), doc(2, "2024-03-03T00:00:00Z"),
                               doc(3, "2027-01-02T00:00:00Z")], EXPENSE_DOC)
    kept = {r["id"] for r in docs_op.change_window(d, *sync_window(f, RUN)).collect()}
    assert kept == {2}
