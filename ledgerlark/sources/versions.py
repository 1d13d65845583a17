"""Facts stored by month, where a new version holds only the months that a load changed.

Every version is a folder of months; a small list beside it, written last, names them. Each month is
read from the newest version that lists it, and months that no version lists from the given
table, so a small load writes little however large the fact is. An interrupted write has no
list: it is never read, and its retry takes the same number. A warehouse has one writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from ledgerlark.sources.sinks import write_counted
from ledgerlark.sources.tables import read_table, table_path

NO_MONTH = "none"


def _located(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    location, store = _located(spark, path)
    return store.exists(location)


def completed(spark: SparkSession, table: str, kind: str = "version") -> list[int]:
    """Numbers of the finished ``<kind>=<number>`` folders, ascending."""
    location, store = _located(spark, table)
    if not store.exists(location):
        return []
    names = [status.getPath().getName() for status in store.listStatus(location)]
    return sorted(int(name.split("=", 1)[1]) for name in names
                  if name.startswith(f"{kind}=") and exists(spark, f"{table}/{name}/_SUCCESS"))


def month_of(date: str) -> Column:
    """The month of a time as text; rows without a time form a month of their own."""
    return F.coalesce(F.substring(F.col(date).cast("string"), 1, 7), F.lit(NO_MONTH))


@dataclass(frozen=True)
class StoredFact:
    """Table ``name`` as given in ``folder`` and changed by the versions in ``warehouse``; empty when there is neither."""

    spark: SparkSession
    folder: str
    warehouse: str
    name: str
    schema: StructType
    #: The time or date column that months are taken from.
    date: str = "date_dt"

    @property
    def path(self) -> str:
        return f"{self.warehouse}/{self.name}"

    def next_version(self) -> int:
        return max(completed(self.spark, f"{self.path}/months"), default=0) + 1

    def newest(self) -> dict[int, list[str]]:
        """The months to read from each version."""
        done = completed(self.spark, f"{self.path}/months")
        if not done:
            return {}
        lists = self.spark.read.schema("month string, version int").parquet(f"{self.path}/months").where(F.col("version").isin(done))
        months: dict[int, list[str]] = {}
        for month, version in lists.groupBy("month").agg(F.max("version")).collect():
            months.setdefault(version, []).append(month)
        return months

    def changed_since(self, version: int) -> list[str]:
        """Months that ``version`` or a later one has written."""
        return sorted(month for number, months in self.newest().items() if number >= version for month in months)

    @cached_property
    def given_months(self) -> list[str]:
        """Months of the given table. Jobs don't change it, so it is looked through once."""
        if not exists(self.spark, table_path(self.folder, self.name)):
            return []
        return months_in(read_table(self.spark, self.folder, self.name), self.date)

    def months(self) -> list[str]:
        """Months of the given table and of all versions; the rows of some may have moved to others."""
        return sorted({*self.given_months, *(month for listed in self.newest().values() for month in listed)})

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The current rows, or those of some months; folders of other months aren't opened.

        The given table isn't opened either when versions have all the months that it could add.
        """
        chosen, columns = self.newest(), self.schema.names
        if exists(self.spark, table_path(self.folder, self.name)):
            rows = read_table(self.spark, self.folder, self.name).select(columns)
        else:
            rows = self.spark.createDataFrame([], self.schema)
        listed_months = {month for listed in chosen.values() for month in listed}
        if chosen:
            rows = rows.where(~month_of(self.date).isin([month for listed in chosen.values() for month in listed]))
        if months is not None:
            rows = rows.where(month_of(self.date).isin(months))
            chosen = {version: [month for month in listed if month in set(months)] for version, listed in chosen.items()}
        chosen = {version: listed for version, listed in chosen.items() if listed}
        if not chosen:
            return rows
        layout = StructType([*self.schema.fields]).add("version", IntegerType()).add("month", StringType())
        stored = (self.spark.read.schema(layout).option("basePath", f"{self.path}/rows")
                  .parquet(*(f"{self.path}/rows/version={version}" for version in sorted(chosen))))
        wanted = ((F.col("version") == version) & F.col("month").isin(listed) for version, listed in chosen.items())
        stored = stored.where(reduce(Column.__or__, wanted)).select(columns)
        return stored if listed_months.issuperset(self.given_months if months is None else months) else rows.unionByName(stored)

    def store(self, rows: DataFrame, months: list[str], version: int | None = None) -> None:
        """Write ``rows``, all there are in ``months``, as a new version: by default, the next one."""
        version = version or self.next_version()
        parts = rows.select(*self.schema.names, month_of(self.date).alias("month")).hint("rebalance", "month")
        write_counted(parts, f"{self.path}/rows/version={version}", partition="month")
        listed = self.spark.createDataFrame([(month,) for month in months], "month string").coalesce(1)
        listed.write.mode("overwrite").parquet(f"{self.path}/months/version={version}")


def months_in(rows: DataFrame, *dates: str) -> list[str]:
    """All months of the given time columns: as many as the calendar has, at most."""
    return sorted(row[0] for row in rows.select(F.explode(F.array(*map(month_of, dates)))).distinct().collect())
