"""Data-quality checks: source freshness, required cells, share sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.dates import ntz_micros

# Freshness thresholds in hours: warn above the first, error above the second.
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 120


def source_freshness(sources: dict[str, DataFrame], as_of: str, unchecked=()) -> DataFrame:
    """One row per source: newest ``loaded`` time, its age at ``as_of`` in hours, and a status.

    Each input has one timestamp column ``loaded``.  Sources named in
    ``unchecked`` report age with a null status; an empty or all-null source is
    an error.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    parts = []
    for name, df in sources.items():
        agg = df.agg(F.max("loaded").alias("loaded_at")).select(F.lit(name).alias("source_table"), "loaded_at")
        parts.append(agg.withColumn("checked", F.lit(name not in unchecked)))
    u = reduce(DataFrame.unionByName, parts)
    age = (ntz_micros(now) - ntz_micros(F.col("loaded_at"))) / 3.6e9
    status = (
        F.when(~F.col("checked"), F.lit(None).cast("string"))
        .when(F.col("loaded_at").isNull(), "error")
        .when(F.col("age_hours") > ERROR_AFTER_HOURS, "error")
        .when(F.col("age_hours") > WARN_AFTER_HOURS, "warn")
        .otherwise("pass")
    )
    return u.withColumn("age_hours", age.cast("double")).select(
        "source_table", "loaded_at", "age_hours", status.alias("status"))
