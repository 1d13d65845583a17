"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers split a text into tokens that spell the same bytes. Wherever both end a
token, a group closes, and all tokens of a group are linked with each other. The corpus
says which links are typical: for each pair of token ids, how many documents link it.

The distinct pairs get numbers from a minimal perfect hash. The counts of all tasks become plain vectors
indexed by these numbers, which are summed as a tree, and a second alignment of
every document looks its pairs up. Memory is bounded: beyond ``PART`` pairs, the ids of the first tokenizer are
divided, and each part is counted and looked up on its own.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlark.llm.bpe import groups
from ledgerlark.llm.merges import byte_symbols, tokenizer_path
from ledgerlark.llm.pair_index import PairIndex
from ledgerlark.llm.tables import read, stored

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct id pairs counted at once.
PART = 2_000_000
#: Entries of a count vector in one row.
BLOCK = 1 << 16
#: Stretches of text that one worker remembers at most.
MEMO = 600_000
#: A pair of ids as one number: the first times ``SPAN`` plus the second.
SPAN = 1 << 20
#: No token of either tokenizer goes on across a space or line end that follows other signs, or from a letter to these marks.
#: The pattern starts with all signs that can follow a cut, as that makes the search fast.
CUT = re.compile(r"[ \n.,;:!?](?:(?<=\S[ \n])|(?<=[^\W\d_][.,;:!?]))")
SPACE = "▁"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, as many as its size says, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def cut(text: str) -> list[str]:
    """The stretches of a text."""
    if "\0" in text:
        starts = [match.start() for match in CUT.finditer(text)]
        return [text[start:stop] for start, stop in zip([0, *starts], [*starts, len(text)])]
    return CUT.sub("\0\\g<0>", text).split("\0")


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorting is faster here than hashing, which ``numpy.unique`` does."""
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=-1) != 0]


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


class Aligner:
    """Aligns texts stretch by stretch and remembers the stretches; new ones are aligned all at once."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.a = Tokenizer.from_file(bytes_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_path)
        code = {symbol: byte for byte, symbol in byte_symbols().items()}
        spelled = lambda token: bytes(code[s] for s in token) if all(s in code for s in token) else token.encode()
        tokens = {i: spelled(token) for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        #: the bytes that the tokens of both spell, and their number
        self.bytes = ([tokens.get(i, b"") for i in range(max(tokens) + 1)],
                      [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        self.lengths = tuple(np.array([*map(len, spelling)]) for spelling in self.bytes)
        self.b_space = self.b.piece_to_id(SPACE)
        #: each id as text, followed by what can come after it
        self.written = [f"{i}{after}" for after in ",|;" for i in range(max(map(len, self.bytes)))]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: for each stretch: tokens of both, groups, links, whether its bytes differ, and how many rows of ``pairs`` it has
        self.sizes = np.empty((0, 6), dtype=np.int64)
        #: id pairs and how often they are linked
        self.pairs = np.empty((0, 2), dtype=np.int64)

    def _first(self, stretches: list[str]) -> list[list[int]]:
        return [found.ids for found in self.a.encode_batch_fast(stretches, add_special_tokens=False)]

    def _second(self, stretches: list[str]) -> list[list[int]]:
        """Ids of the second tokenizer. It puts a space before what it is given; a line end, never part of a longer token, keeps that apart."""
        given = self.b.encode([s[1:] if s[0] == " " else "\n" + s for s in stretches], num_threads=1)
        return [[self.b_space] if s == " " else ids if s[0] == " " else ids[2:] for s, ids in zip(stretches, given)]

    def _learn(self, stretches: list[str]) -> None:
        sides = [self._first(stretches), self._second(stretches)]
        data = [s.encode() for s in stretches]
        wrong = np.zeros(len(data), dtype=bool)
        for ids, spelling in zip(sides, self.bytes):
            if b"".join(map(spelling.__getitem__, chain.from_iterable(ids))) != b"".join(data):
                wrong |= [b"".join(map(spelling.__getitem__, row)) != text for row, text in zip(ids, data)]
        if wrong.any():
            sides = [[[] if no else row for no, row in zip(wrong, ids)] for ids in sides]
        self.known.update(zip(stretches, range(len(self.known), len(self.known) + len(stretches))))
        counts = [np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) for ids in sides]
        ids = [np.fromiter(chain.from_iterable(rows), dtype=np.int64, count=n.sum()) for rows, n in zip(sides, counts)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        shared = ends[0][ends[1][np.minimum(np.searchsorted(ends[1], ends[0]), len(ends[1]) - 1)] == ends[0]] if len(ends[1]) else ends[1]
        group = [np.searchsorted(shared, end) for end in ends]
        # the stretch of each group is that of its last token
        last = np.flatnonzero(np.diff(group[0], append=-1))
        owner = np.repeat(np.arange(len(data)), counts[0])[last]
        # equal ids of a group are counted before they are paired, so long unshared stretches stay small
        (one, n), (two, m) = (counted(g * SPAN + i) for g, i in zip(group, ids))
        first, size = np.searchsorted(two // SPAN, np.arange(len(shared))), np.bincount(two // SPAN, minlength=len(shared))
        at = one // SPAN
        partner = ranges(first[at], size[at])
        pairs = np.stack([np.repeat(one % SPAN, size[at]) * SPAN + two[partner] % SPAN, np.repeat(n, size[at]) * m[partner]], axis=1)
        by_stretch = lambda values, weights=None: np.bincount(values, weights, minlength=len(data)).astype(np.int64)
        where = owner[np.repeat(at, size[at])]
        self.sizes = np.concatenate([self.sizes, np.stack(
            [*counts, by_stretch(owner), by_stretch(where, pairs[:, 1]), wrong, by_stretch(where)], axis=1)])
        self.pairs = np.concatenate([self.pairs, pairs])
        self.starts = np.cumsum(self.sizes[:, 5]) - self.sizes[:, 5]
        self._write(ids, group, by_stretch(owner, np.bincount(group[0], minlength=len(shared)) + np.bincount(group[1], minlength=len(shared))))

    def _write(self, ids: list[np.ndarray], group: list[np.ndarray], tokens: np.ndarray) -> None:
        """The groups of each stretch as text: "a1,a2|b1;", where ``tokens`` says how many ids a stretch has."""
        span = len(self.written) // 3
        ends = [np.diff(g, append=-1) != 0 for g in group]
        codes = np.concatenate([i + span * end * after for i, end, after in zip(ids, ends, (1, 2))])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        parts, stops = [*map(self.written.__getitem__, codes[order].tolist())], np.cumsum(tokens).tolist()
        self.groups += ["".join(parts[start:stop]) for start, stop in zip([0, *stops], stops)]

    def stretches(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' stretches as numbers, one after the other, and where each text starts; an empty text has none."""
        split = [cut(" " + text) if text else [] for text in texts]
        used = set().union(*split)
        new = used - self.known.keys()
        if len(self.known) + len(new) > MEMO:
            self._forget()
            new = used
        if new:
            self._learn([*new])
        starts = np.cumsum([0, *map(len, split)])
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=starts[-1]), starts

    def links(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id pairs of each stretch, how often it links them, and the position of the stretch in ``numbers``."""
        if not len(numbers):
            return (np.empty(0, dtype=np.int64),) * 3
        n = self.sizes[numbers, 5]
        pairs, times = self.pairs[ranges(self.starts[numbers], n)].T
        return pairs, times, np.repeat(np.arange(len(numbers)), n)


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(*paths: str) -> Aligner:
    """The aligner of two vocabulary files, built once in each worker."""
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the rows from each start to the next."""
    running = np.concatenate([np.zeros((1, *values.shape[1:]), dtype=np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return running[starts[1:]] - running[starts[:-1]]


def spelled_alike(bpe: Aligner, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches, starts and sizes of the texts; a text that either tokenizer spells differently is an empty one."""
    numbers, starts = bpe.stretches(texts)
    sizes = bpe.sizes[numbers]
    differs = sums(sizes[:, 4], starts) > 0
    if differs.any():
        return spelled_alike(bpe, ["" if wrong else text for text, wrong in zip(texts, differs)])
    return numbers, starts, sizes


def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of all parts and their counts added up."""
    values, which = np.unique(np.concatenate([values for values, _ in found]), return_inverse=True)
    return values, np.bincount(which, np.concatenate([n for _, n in found]), minlength=len(values)).astype(np.int64)


def task_counts(texts: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """In how many texts of each task an id pair is linked: ``task``, ``pair``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, found = aligner(*paths), [(np.empty(0, dtype=np.int64),) * 2]
        for batch in batches:
            for group in groups(batch.column(0).to_pylist()):
                numbers, starts, _ = spelled_alike(bpe, group)
                said = distinct(np.repeat(np.arange(len(group)), np.diff(starts)) << 32 | numbers)  # each stretch once a text
                pairs, _, at = bpe.links(said & (1 << 32) - 1)
                once = distinct((said >> 32)[at] << 40 | pairs)
                found.append(counted(once & (1 << 40) - 1))
                if len(found) == 8:
                    found = [merged(found)]
        pairs, n = merged(found)
        task = np.full(len(pairs), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([*map(pa.array, (task, pairs, n))], ["task", "pair", "n"])

    return texts.mapInArrow(count, "task long, pair long, n long")


def summed_vectors(counts: DataFrame, index) -> DataFrame:
    """The counts of all tasks as one vector in the order of the index: rows of ``block`` and 64-bit ``counts``."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = index.value
        vector = np.zeros(len(pairs.keys), dtype=np.int64)
        for batch in batches:
            np.add.at(vector, pairs.numbers(batch.column("pair").to_numpy()), batch.column("n").to_numpy())
        blocks = [vector[i:i + BLOCK].tobytes() for i in range(0, len(vector), BLOCK)]
        lane = math.isqrt(TaskContext.get().partitionId())  # n tasks make about as many branches as each branch has tasks
        yield pa.RecordBatch.from_arrays([pa.array([lane] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int64()),
                                          pa.array(blocks, pa.binary())], ["lane", "block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row, dtype=np.int64) for row in table["counts"].to_pylist())
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    vectors = counts.mapInArrow(scatter, "lane long, block long, counts binary")
    branches = vectors.groupBy("lane", "block").applyInArrow(add, "block long, counts binary")
    return branches.groupBy("block").applyInArrow(add, "block long, counts binary")


REPORT = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def looked_up(documents: DataFrame, table, paths: tuple[str, str], digest: bool) -> DataFrame:
    """Align every document again and add up what ``table`` says of its links."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, (pairs, counts, best) = aligner(*paths), table.value
        for batch in batches:
            at = 0
            for group in groups(batch.column("text").to_pylist()):
                numbers, starts, sizes = spelled_alike(bpe, group)
                used, which = np.unique(numbers, return_inverse=True)
                keys, times, stretch = bpe.links(used)
                place = pairs.numbers(keys)
                times = np.where(place >= 0, times, 0)
                values = np.zeros((len(used), 2), dtype=np.int64)
                if len(counts):
                    np.add.at(values, stretch, np.stack([times * best[place], times * counts[place]], axis=1))
                totals = np.hstack([sums(sizes[:, :4], starts), sums(values[which], starts)])
                texts = ["".join([bpe.groups[i] for i in numbers[a:b].tolist()])[:-1] for a, b in zip(starts, starts[1:])]
                if digest:
                    texts = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(group)), batch.column("text_hash").slice(at, len(group)),
                     *map(pa.array, totals.T.copy()), pa.array(texts, pa.string())],
                    ["doc_id", "text_hash", *(column.split()[0] for column in REPORT.split(", "))])
                at += len(group)

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(align, f"doc_id long, text_hash long, {REPORT}")


def align_tokens(documents: DataFrame, folder: str | None = None, digest: bool = False, part: int = PART) -> DataFrame:
    """Align the tokens of two tokenizers in every document and weigh the links by the corpus.

    One row per document: ``doc_id``; ``n_a``, ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``, the links
    whose pair is in as many documents as any pair of its first id; ``count_sum``, the documents of all links
    added up; and ``groups``, the ids of each group as "a1,a2|b1;a3|b2,b3", or with ``digest`` their SHA-256.

    The first tokenizer reads the text after a space, as the second puts one before it. A text that is
    null or empty, or that either tokenizer spells differently, has no tokens: zeros and an
    empty string. Repeated rows count as documents of their own. An empty table gives no rows.
    ``folder`` holds the vocabularies; it defaults to TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    paths = (tokenizer_path(BYTES, folder), tokenizer_path(PIECES, folder))
    counts = stored(task_counts(documents.select("text"), paths), "token-pair-counts")
    pairs = stored(counts.select("pair").distinct(), "token-pairs")
    parts = max(1, math.ceil(pairs.count() / part))
    results = []
    for number in range(parts):
        own = F.expr(f"pmod(pair div {SPAN}, {parts}) = {number}")  # all pairs of an id in one part
        index = PairIndex(pairs.filter(own).toArrow()["pair"].to_numpy())
        blocks = summed_vectors(counts.filter(own), spark.sparkContext.broadcast(index)).orderBy("block").toArrow()
        vector = np.frombuffer(b"".join(blocks["counts"].to_pylist()), dtype=np.int64)
        highest = np.zeros(SPAN, dtype=np.int64)
        np.maximum.at(highest, index.keys // SPAN, vector)
        best = vector == highest[index.keys // SPAN]
        results.append(looked_up(documents, spark.sparkContext.broadcast((index, vector, best)), paths, digest))
    return added_up(results)


def added_up(parts: list[DataFrame]) -> DataFrame:
    """One row per document from the results of all parts, which differ in ``n_best`` and ``count_sum`` only."""
    if len(parts) == 1:
        return parts[0].drop("text_hash")
    same = ["doc_id", "text_hash", "n_a", "n_b", "n_groups", "n_links", "groups"]
    totals = reduce(DataFrame.unionByName, parts).groupBy(*same).agg(
        (F.count("*") / len(parts)).cast("int").alias("copies"), *(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    each = totals.select("*", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.expr(f"{c} div copies").alias(c) for c in ("n_best", "count_sum")), "groups")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of every document in ``folder`` and report digests of the groups."""
    return align_tokens(read(spark, folder, "documents"), digest=True).withColumnRenamed("groups", "groups_sha256")
