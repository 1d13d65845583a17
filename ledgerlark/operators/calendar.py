"""Per-group day calendar spanning the group's raw expense rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.dates import sunday_week_number, sunday_week_start


def group_bounds(fact: DataFrame) -> DataFrame:
    """Earliest and latest business date per group over *all* rows (deleted and payments too)."""
    return fact.groupBy("group_id").agg(
        F.to_date(F.min("date_dt")).alias("min_date"),
        F.to_date(F.max("date_dt")).alias("max_date"),
    ).where(F.col("min_date").isNotNull())


def relative_month_label(month_date, max_month, year_month):
    """'This Month' for the latest month, 'Last Month' for the one before, else ``year_month``."""
    return (
        F.when(month_date == max_month, F.lit("This Month"))
        .when(month_date == F.add_months(max_month, -1), F.lit("Last Month"))
        .otherwise(year_month)
    )


def calendar_months(fact: DataFrame) -> DataFrame:
    """One row per group and month of its calendar: month_date, month_index, year_num,
    month_date_ly and year_month_report.  Months are contiguous, so month_index is
    computed arithmetically instead of with a global ranking window."""
    b = group_bounds(fact).select(
        "group_id",
        F.trunc("min_date", "month").alias("first_month"),
        F.trunc("max_date", "month").alias("last_month"),
    )
    m = b.select(
        "group_id", "first_month", "last_month",
        F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month"))).alias("month_date"),
    )
    return m.select(
        "group_id",
        "month_date",
        (F.months_between("month_date", "first_month").cast("int") + 1).alias("month_index"),
        F.year("month_date").alias("year_num"),
        F.add_months("month_date", -12).alias("month_date_ly"),
        relative_month_label(F.col("month_date"), F.col("last_month"),
                             F.date_format("month_date", "yyyy MMM")).alias("year_month_report"),
    )


def build_calendar(fact: DataFrame) -> DataFrame:
    """Each group's day calendar from its earliest to latest expense date, both inclusive."""
    b = group_bounds(fact)
    days = b.select(
        "group_id",
        F.explode(F.sequence("min_date", "max_date")).alias("date"),
        F.trunc("min_date", "month").alias("first_month"),
        F.trunc("max_date", "month").alias("last_month"),
    )
    d = F.col("date")
    date_ly = F.add_months(d, -12)
    year_month = F.date_format(d, "yyyy MMM")
    month_date = F.trunc(d, "month")
    return days.select(
        "group_id",
        d.alias("date"),
        F.date_format(d, "yyyyMM").cast("int").alias("year_month_id"),
        F.date_format(d, "yyyy-MM-dd").alias("date_id"),
        date_ly.alias("date_ly"),
        F.year(d).alias("year_num"),
        F.quarter(d).alias("quarter_num"),
        F.month(d).alias("month_num"),
        sunday_week_number(d).alias("week_num"),
        F.dayofmonth(d).alias("day_num"),
        F.trunc(d, "year").alias("year_date"),
        F.trunc(d, "quarter").alias("quarter_date"),
        month_date.alias("month_date"),
        F.trunc(date_ly, "month").alias("month_date_ly"),
        sunday_week_start(d).alias("week_date"),
        year_month.alias("year_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(F.dayofweek(d).isin(1, 7), 0).otherwise(1).alias("day_is_weekday"),
        relative_month_label(month_date, F.col("last_month"), year_month).alias("year_month_report"),
        (F.months_between(month_date, "first_month").cast("int") + 1).alias("month_index"),
    )
