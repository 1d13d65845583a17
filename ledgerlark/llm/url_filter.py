"""Block lists over time: was the host of a capture listed when it was fetched?

List entries are dated additions and removals of domains. They become intervals in which
a domain is listed, and every capture is checked against the intervals that hold at its
own fetch time. An entry covers its domain and all subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.llm.tables import bounded, stored


def host_of(url: str) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if there is none."""
    authority = F.regexp_extract(F.trim(F.lower(F.col(url))), r"^[a-z][a-z0-9+.\-]*://([^/?#\\]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, "^.*@", ""), r"\.?(:[0-9]*)?$", "")
    return F.when(host != "", host)


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals ``since`` <= t < ``until`` (null: still listed) for each ``domain``.

    ``entries`` has ``domain``, ``dated`` and ``listed`` (true: added, false: removed).
    Of entries with equal domain and time, an addition wins. Rows with a null are ignored.
    """
    events = (entries.select(F.lower("domain").alias("domain"), "dated", "listed").dropna()
              .groupBy("domain", "dated").agg(F.max("listed").alias("listed")))
    following = F.lead("dated").over(Window.partitionBy("domain").orderBy("dated"))
    return events.withColumn("until", following).filter("listed").select("domain", F.col("dated").alias("since"), "until")


def filter_urls(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """All rows and columns of ``captures`` with a struct ``verdict``.

    It has ``host``, ``blocked``, and the most specific listed domain with its interval
    (``domain``, ``since``, ``until``; null if not blocked). A null URL, host or fetch time
    isn't blocked. Repeated rows stay. Without entries nothing is blocked.
    """
    rows = captures.select(F.struct("*").alias("row"), host_of(url).alias("host"), F.col(fetched).alias("at"))
    # each host is looked up once, however many captures it has
    labels = F.split("host", r"\.")
    # no listed domain has more labels than this, so a long host needs no longer suffixes
    deepest = entries.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    suffixes = F.transform(F.sequence(F.greatest(F.size(labels) - deepest + 1, F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.select("host").filter("host is not null").distinct()
    found = hosts.select("host", F.explode(suffixes).alias("domain")).join(listed_intervals(entries), "domain")
    periods = found.groupBy("host").agg(F.sort_array(
        F.collect_list(F.struct(F.length("domain").alias("size"), "domain", "since", "until")), asc=False).alias("periods"))
    matched = rows.join(bounded(stored(periods, "listed-hosts")), "host", "left")
    active = F.filter("periods", lambda p: (p["since"] <= F.col("at")) & (p["until"].isNull() | (F.col("at") < p["until"])))
    best = F.get(active, F.lit(0))
    verdict = F.struct("host", best.isNotNull().alias("blocked"), best["domain"].alias("domain"),
                       best["since"].alias("since"), best["until"].alias("until"))
    return matched.select("row.*", verdict.alias("verdict"))
