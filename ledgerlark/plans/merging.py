"""The last step of every load: merge a stage into a fact and keep what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlark.operators.merge import MergeSpec, merge_counts, merge_rows, merge_strategy
from ledgerlark.sources.sinks import log, overwrite_table
from ledgerlark.sources.versions import StoredFact, months_in


def store_merge(fact: StoredFact, stage: DataFrame, spec: MergeSpec, run_date: str) -> DataFrame:
    """Merge ``stage`` into ``fact``, store the months that change, and return the fact as it is then.

    The changed rows are found once and kept as ``<name>_changes``; their months are written anew from them
    and the rows beside them, and the counts in ``<name>_merge_counts`` are taken from them.
    ``stage`` must be a written table, since it is read several times.
    """
    how = merge_strategy(stage)
    merged = merge_rows(fact.read(), stage, spec, run_date, how)
    changes = overwrite_table(merged.where("merge_action != 'kept'"), fact.warehouse, f"{fact.name}_changes")
    months = months_in(changes, "date_dt", "date_before")
    if months:
        beside = merge_rows(fact.read(months), stage, spec, run_date, how).where("merge_action = 'kept'")
        fact.store(beside.unionByName(changes), months)
    counts = overwrite_table(merge_counts(changes, stage, spec.keys), fact.warehouse, f"{fact.name}_merge_counts")
    log.info("%s, %s, months %s: %s", fact.name, run_date, months, {row["action"]: row["rows"] for row in counts.collect()})
    return fact.read()
