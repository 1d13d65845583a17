import datetime as dt
from decimal import Decimal
from ledgerlark.operators import settlement
from ledgerlark.operators.settlement import restated_months, settled_balances

MEMBERS = "user_id long, person string"
D = Decimal


def test_settled_balances_use_the_newest_live_version_once(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, 10, 1, "CAD", None, D("10"), D("5"), None, new), (1, 10, 1, "CAD", None, D("10"), D("5"), None, new),
            (1, 10, 1, "CAD", None, D("90"), D("5"), None, old), (2, 10, 1, "CAD", "payment", D("0"), D("5"), None, new),
            (3, 10, 1, "CAD", None, D("7"), D("0"), new, new), (4, 11, 1, None, "equal", D("1"), D("3"), None, new)]
    fact = spark.createDataFrame(rows, "exp_id long, user_id long, group_id long, exp_currency string, creation_method string, "
                                       "paid_share decimal(18,2), owed_share decimal(18,2), deleted_dt timestamp_ntz, updated_dt timestamp_ntz")
    out = {tuple(r) for r in settled_balances(fact, spark.createDataFrame([(10, "ann")], MEMBERS)).collect()}
    assert out == {(1, 10, "ann", "CAD", D("5"), D("-5"), D("0")), (1, 11, None, None, D("-2"), D("0"), D("-2"))}


def test_a_long_statement_is_sorted_by_more_tasks(spark, monkeypatch):
    # Made-up shares of two members; every third has no currency.
    fact = spark.range(600).selectExpr(
        "id div 2 as exp_id", "id % 2 as user_id", "1L as group_id", "if(id % 3 = 0, null, 'CAD') as exp_currency", "cast(null as string) as creation_method",
        "cast(id as decimal(18,2)) as paid_share", "cast(1 as decimal(18,2)) as owed_share", "cast(null as timestamp_ntz) as deleted_dt",
        "timestamp_ntz'2024-01-01 00:00:00' as updated_dt", "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, cast(id div 2 as int)) as date_dt", "'tea' as exp_desc")
    people = spark.createDataFrame([(0, "ann"), (1, "bo")], MEMBERS)
    usual = sorted(map(str, settlement.member_statement(fact, people).collect()))
    monkeypatch.setattr(settlement, "TASK_ROWS", 50)
    assert settlement.spread(fact, 600, "exp_id").rdd.getNumPartitions() == 12
    assert settlement.spread(fact, 100, "exp_id").rdd.getNumPartitions() == fact.rdd.getNumPartitions()
    spread = settlement.member_statement(fact, people).collect()
    assert sorted(map(str, spread)) == usual and len(usual) == 600
    last = {(r.user_id, r.exp_currency): r for r in sorted(spread, key=lambda r: r.line_no)}
    assert {k: (r.line_no, r.balance) for k, r in last.items()} == {
        (u, c): (len(ids), D(sum(ids) - len(ids))) for u in (0, 1) for c in (None, "CAD") for ids in [[i for i in range(600) if i % 2 == u and (i % 3 == 0) == (c is None)]]}


def test_restated_months_report_both_months_of_a_moved_expense(spark):
    schema = "group_id long, user_id long, exp_id long, date timestamp_ntz, owed_share_cad double"
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    before = spark.createDataFrame([(1, 10, 1, jan, 5.0), (1, 10, 2, jan, 2.0), (1, 10, 3, dt.datetime(2024, 3, 1), 1.0)], schema)
    after = spark.createDataFrame([(1, 10, 1, feb, 5.0), (1, 10, 2, jan, 2.0), (1, 10, 3, dt.datetime(2024, 3, 1), 1.001)], schema)
    out = {tuple(r)[2:] for r in restated_months(before, after, spark.createDataFrame([(10, "ann")], MEMBERS)).collect()}
    assert out == {(dt.date(2024, 1, 1), 1, 7.0, 2.0, -5.0), (dt.date(2024, 2, 1), 1, 0.0, 5.0, 5.0)}
