"""Period comparison over a dense month series: this year, last year, YTD, 3-month, previous month.

The input holds one row per key and calendar month with no gaps (a scaffold),
so "the same month last year" is ``lag(12)`` and "previous month" is
``lag(1)`` on the series instead of self-joins.  All windows share one
partitioning on the series keys, so the series is shuffled once.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Measure names, in output order.
MEASURES = ("ty", "ly", "ytd_ty", "ytd_ly", "3mnth_ty", "3mnth_ly", "prev_mnth_ty", "prev_mnth_ly")


def period_measures(series: DataFrame, keys: list[str], values: Iterable[str],
                    name: Callable[[str, str], str], keep: Iterable[str] = ()) -> DataFrame:
    """Add the eight period measures of each value column.

    ``series`` must carry ``month_date``, ``month_index`` (consecutive per key)
    and ``year_num``.  ``name(value, measure)`` gives each output column name.
    Sums skip nulls and stay null when every input is null; the 3-month
    average always divides by three.  ``keep`` lists extra columns to carry.
    """
    values = list(values)
    order = "month_index"
    by_key = Window.partitionBy(*keys).orderBy(order)
    ytd = Window.partitionBy(*keys, "year_num").orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    last3 = by_key.rangeBetween(-2, 0)
    base_cols = [*keys, "month_date", order, "year_num", *keep]

    s = series.repartition(*keys)
    first = []
    for v in values:
        a = F.col(v).cast("double")
        first += [
            a.alias(f"{v}__ty"),
            F.sum(a).over(ytd).alias(f"{v}__ytd_ty"),
            (F.sum(a).over(last3) / 3).alias(f"{v}__3mnth_ty"),
            F.lag(a, 1).over(by_key).alias(f"{v}__prev_mnth_ty"),
        ]
    s = s.select(*base_cols, *first)
    out = []
    for v in values:
        for m in ("ty", "ytd_ty", "3mnth_ty", "prev_mnth_ty"):
            out.append(F.col(f"{v}__{m}").alias(name(v, m)))
            out.append(F.lag(f"{v}__{m}", 12).over(by_key).alias(name(v, m.replace("ty", "ly"))))
    return s.select(*base_cols, *out)
