"""Exported sheet files: rows with their place in the file, settings as a map, and a table under its own header.

Sheets have settings and notes above their tables, and blank rows within them, so a place in the file
means something. CSV readers for tables skip blank rows; this one keeps every row and its number.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.operators.dimensions import broadcast_if_small

#: Rows that leave a worker at a time.
BATCH = 10_000


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        for path, content in zip(*(column.to_pylist() for column in batch.columns)):
            held: list[tuple[int, list[str | None]]] = []
            for number, cells in enumerate(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")), 1):
                held.append((number, [cell or None for cell in cells]))
                if len(held) == BATCH:
                    yield _batch(path, held)
                    held = []
            yield _batch(path, held)


def _batch(path: str, rows: list[tuple[int, list[str | None]]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * len(rows), pa.string()), pa.array([number for number, _ in rows], pa.int64()),
         pa.array([cells for _, cells in rows], pa.list_(pa.string()))], ["path", "row_no", "cells"])


def read_grid(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the CSV files under ``path``: ``path``, ``row_no`` from 1, and ``cells``; an empty cell is null.

    A file is read by one task, as line breaks inside cells allow no other split; it is as large as a sheet can be.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "[!_.]*").load(path)
    return files.select("path", "content").mapInArrow(_rows, "path string, row_no long, cells array<string>")


def settings(grid: DataFrame, first: int, last: int) -> DataFrame:
    """Keys and values in the first two cells of some rows, as one map for each file: ``path``, ``settings``.

    Rows with fewer cells or no key are skipped; the last value of a key wins.
    """
    pairs = grid.where(F.col("row_no").between(first, last) & (F.size("cells") >= 2) & F.col("cells")[0].isNotNull())
    newest = pairs.groupBy("path", F.col("cells")[0].alias("key")).agg(F.max_by(F.struct(F.col("cells")[1].alias("value")), "row_no").alias("v"))
    return newest.groupBy("path").agg(F.map_from_entries(F.collect_list(F.struct("key", "v.value"))).alias("settings"))


def table_below(grid: DataFrame, header: int, columns: list[str], last: int | None = None) -> DataFrame:
    """The rows below row ``header``, which names the columns: ``path``, ``row_no`` and the named ``columns``.

    Short rows end in nulls, and so does a column that a file's header doesn't name. Of a repeated name the first counts.
    """
    names = grid.where(F.col("row_no") == header).select("path", F.col("cells").alias("names"))
    rows = grid.where(F.col("row_no") > header) if last is None else grid.where(F.col("row_no").between(header + 1, last))
    place = lambda name: F.array_position("names", F.lit(name)).cast("int")
    cell = lambda name: F.when(place(name) > 0, F.try_element_at("cells", F.greatest(place(name), F.lit(1))))
    return rows.join(broadcast_if_small(names), "path").select("path", "row_no", *(cell(name).alias(name) for name in columns))
