"""Token ids in ORC files, in order of document id, with the metadata that lets readers skip.

ORC stores integer lists run-length encoded and keeps minimum and maximum ids for every
stripe and row group. Documents are written in order of id, so a reader that looks for a
few ids opens few stripes; Bloom filters on the id rule out most of the rest. Stripes are
read in parallel.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlark.llm.bpe import groups
from ledgerlark.llm.merges import MergeRules, load_rules, tokenizer_path
from ledgerlark.llm.tables import bounded, new_folder, read, stored

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
ORC_OPTIONS = {"compression": "zstd", "orc.stripe.size": str(64 << 20), "orc.row.index.stride": "1000",
               "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}
FILE_SCHEMA = "doc_id long, part int, place long, n_tokens long, ids array<int>"
#: Pieces of text whose ids one worker remembers at most.
MEMO = 600_000
#: White space other than single spaces and line ends; texts with it are cut more carefully.
UNUSUAL = re.compile(r"[ \n]{2}|[\t\x0b-\r\x1c-\x1f\x85\xa0  -     　]")
CAREFUL = re.compile(r"[\t-\r \x85\xa0  -     　]*"
                     r"[^\t-\r \x85\xa0  -     　]+|.+", re.DOTALL)
PUNCTUATED = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-;=-@\[-`{-~]*)")
WORD = re.compile(r" ?[^\s<]+")
LINES = 2000


class PieceEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct piece once.

    A token never crosses from other signs into white space, so a text can be cut before
    each run of white space and the ids of the pieces joined. The library encodes the
    pieces; most of a corpus is pieces that were seen before.
    """

    def __init__(self, rules: MergeRules):
        self.tokenizer = rules.tokenizer
        self.special = bool(rules.special)
        self.line_end, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.parts: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _cut(self, text: str) -> list[str]:
        """Pieces of the text; "\\r" before a piece says that no space precedes it."""
        if UNUSUAL.search(text) or (self.special and "<|" in text):
            if "<|" in text:  # a special string may hold white space or split it: leave the text whole
                return ["\r" + text]
            return ["\r" + piece for piece in CAREFUL.findall(text)]
        first, *rest = text.replace("\n", " \n").split(" ")
        return ["\r" + first, *rest]

    def _library(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of distinct pieces. Single words are encoded as the lines of longer texts, which costs far less."""
        words = [piece for piece in pieces if WORD.fullmatch(piece)]
        others = [piece for piece in pieces if not WORD.fullmatch(piece)]
        ids = lambda texts: [np.array(found.ids, dtype="<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        result = {piece: found.tobytes() for piece, found in zip(others, ids(others))}
        blocks = [words[i:i + LINES] for i in range(0, len(words), LINES)]
        for block, found in zip(blocks, ids(["\n".join(block) for block in blocks])):
            breaks = np.flatnonzero(found == self.line_end)
            data, starts, ends = found.tobytes(), [0, *(4 * breaks + 4).tolist()], [*(4 * breaks).tolist(), 4 * len(found)]
            result.update((piece, data[start:end]) for piece, start, end in zip(block, starts, ends, strict=True))
        return result

    def _learn(self, new: list[str]) -> None:
        # punctuation after a Western word is always encoded apart from it
        texts = [piece[1:] if piece[:1] == "\r" else piece if piece[:1] == "\n" else " " + piece for piece in new]
        cut = [[part for part in match.groups() if part] if (match := PUNCTUATED.fullmatch(text)) else (text,) for text in texts]
        parts = [*{part for row in cut for part in row} - self.parts.keys()]
        if len(self.parts) + len(parts) > MEMO:
            self.parts = {}
            parts = [*{part for row in cut for part in row}]
        self.parts.update(self._library(parts))
        self.pieces.update(zip(new, [b"".join(map(self.parts.__getitem__, row)) for row in cut]))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [self._cut(text) for text in texts]
        used = set().union(*split)
        new = used - self.pieces.keys()
        if len(self.pieces) + len(new) > MEMO:
            self.pieces, new = {}, used
        self._learn([*new])
        for pieces in split:
            yield b"".join(map(self.pieces.__getitem__, pieces))


_encoders: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a vocabulary file, built once in each worker."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(load_rules(path))
    return _encoders[path]


def write_token_files(documents: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id``, and write ORC files in ascending order of ``doc_id``.

    A null text is an empty one. Null ids come first; rows with equal ids are ordered by
    their text's hash. ``place`` is the number of ids before a document in its file.
    An empty table gives files without rows.
    """
    name = vocabulary or tokenizer_path(VOCABULARY)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        encoder = piece_encoder(name)
        for batch in batches:
            at = 0
            for group in groups(batch.column("text").to_pylist()):
                ids = [found + end for found in encoder.encode(group)]
                counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
                ends = np.cumsum(counts)
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(ids)), pa.array(np.full(len(ids), part, dtype=np.int32)),
                     pa.array(place + ends - counts), pa.array(counts), lists], ["doc_id", "part", "place", "n_tokens", "ids"])
                at += len(ids)
                place += int(ends[-1])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids in all documents before each."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = bounded(stored(sizes.select("part", before.alias("before")), "token-offsets"))
    return rows.join(offsets, "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")


@F.pandas_udf(LongType())
def crc32(ids: pd.Series) -> pd.Series:
    """Checksum of ids as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.asarray(row, dtype="<u4")) for row in ids], dtype="int64")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of every document in ``folder`` and report what the files hold."""
    path = new_folder(spark, "tokens")
    write_token_files(read(spark, folder, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))
