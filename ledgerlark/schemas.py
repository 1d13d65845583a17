"""Declared schemas of the ledger tables and their raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_T = T.DecimalType(18, 2)

EXPENSE_FACT = T.StructType([
    T.StructField("exp_id", T.LongType()),
    T.StructField("date_dt", T.TimestampNTZType()),
    T.StructField("subcat_id", T.LongType()),
    T.StructField("subcat_name", T.StringType()),
    T.StructField("exp_desc", T.StringType()),
    T.StructField("exp_details", T.StringType()),
    T.StructField("creation_method", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("exp_cost", MONEY_T),
    T.StructField("exp_currency", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("net_balance", MONEY_T),
    T.StructField("paid_share", MONEY_T),
    T.StructField("owed_share", MONEY_T),
    T.StructField("deleted_dt", T.TimestampNTZType()),
    T.StructField("created_dt", T.TimestampNTZType()),
    T.StructField("updated_dt", T.TimestampNTZType()),
    T.StructField("etl_insert_dt", T.DateType()),
    T.StructField("etl_update_dt", T.DateType()),
])
EXPENSE_COLUMNS = [f.name for f in EXPENSE_FACT.fields]
EXPENSE_KEYS = ["exp_id", "user_id"]
# The business columns compared and copied by the expense upsert.
EXPENSE_BUSINESS = [c for c in EXPENSE_COLUMNS if c not in EXPENSE_KEYS + ["etl_insert_dt", "etl_update_dt"]]

INCOME_FACT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date_dt", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("person", T.StringType()),
    T.StructField("amount", MONEY_T),
    T.StructField("currency", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("etl_insert_dt", T.DateType()),
    T.StructField("etl_update_dt", T.DateType()),
    T.StructField("group_id", T.LongType()),
])
INCOME_COLUMNS = [f.name for f in INCOME_FACT.fields]

BALANCE_FACT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("date_dt", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("person", T.StringType()),
    T.StructField("amount", MONEY_T),
    T.StructField("currency", T.StringType()),
    T.StructField("process", T.StringType()),
    T.StructField("etl_insert_dt", T.DateType()),
    T.StructField("etl_update_dt", T.DateType()),
    T.StructField("group_id", T.LongType()),
])
BALANCE_COLUMNS = [f.name for f in BALANCE_FACT.fields]

_DOC_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("net_balance", T.StringType()),
    T.StructField("paid_share", T.StringType()),
    T.StructField("owed_share", T.StringType()),
])
# One version of an expense as the expense service returns it.
EXPENSE_DOC = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("deleted_at", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("creation_method", T.StringType()),
    T.StructField("cost", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("category", T.StructType([T.StructField("id", T.LongType()),
                                            T.StructField("name", T.StringType())])),
    T.StructField("users", T.ArrayType(_DOC_USER)),
])

# Raw export of the income, balance and investment sheets (all cells text).
SHEET_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("date_dt", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("person", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("process", T.StringType()),
])
