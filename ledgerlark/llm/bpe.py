"""Byte-pair encoding by speculation: guess all tokens, check all neighbours, merge only what fails.

A greedy longest match proposes tokens for every word of a batch at once. A proposal is
right exactly when all neighbouring tokens fit together, so the distinct neighbours are
checked against the merge rules and the answers remembered. Words with a neighbour
that doesn't fit are merged step by step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlark.llm.merges import MergeRules, load_rules, tokenizer_path
from ledgerlark.llm.tables import read

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids one worker remembers at most.
MEMO = 500_000
#: Characters encoded at a time; a single longer text is a group of its own.
GROUP_CHARS = 1 << 20
BREAK = "\n"


class SpeculativeEncoder:
    """Encode and decode like the ``tokenizers`` library, for vocabularies that drop white space."""

    def __init__(self, rules: MergeRules):
        if not rules.marks_ends:
            raise ValueError("the vocabulary must mark word ends")
        self.rules = rules
        self.size = max([*rules.ids.values(), *rules.special.values()]) + 1
        self.longest = ahocorasick.Automaton()
        self.lengths = np.zeros(self.size, dtype=np.int64)
        for token, i in rules.ids.items():
            if i not in rules.special.values():
                self.longest.add_word(token, i)
                self.lengths[i] = len(token)
        self.longest.make_automaton()
        #: ids, as little-endian 32-bit integers, of special tokens by id, of words, and of text between spaces
        self.specials = {i: pack("<I", i) for i in rules.special.values()}
        self.words: dict[str | int, bytes] = dict(self.specials)
        self.pieces: dict[str, bytes] = {}
        self.special = re.compile("|".join(map(re.escape, rules.special))) if rules.special else None
        self.spelled = [rules.tokenizer.id_to_token(i) or "" for i in range(self.size)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of distinct words in byte symbols, each ending in the end mark."""
        if not words:
            return []
        joined = BREAK.join(words)
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(joined)), dtype=np.int64).reshape(-1, 2)
        last, ids = found[:, 0], found[:, 1]
        first = last - self.lengths[ids] + 1
        ends = np.cumsum([len(word) + 1 for word in words]) - 2  # position of each word's last symbol
        starts = np.concatenate([[0], ends[:-1] + 2])
        word = np.searchsorted(ends, last)
        before = np.concatenate([[-1], ids[:-1]])
        opens = np.isin(first, starts)
        before[opens] = -1
        gap = np.concatenate([[False], first[1:] != last[:-1] + 1]) & ~opens
        wrong = np.zeros(len(words), dtype=bool)
        wrong[word[gap]] = True
        codes, which = np.unique((before + 1) * self.size + ids, return_inverse=True)
        fits = np.fromiter((self.rules.fits(code // self.size - 1, code % self.size) for code in codes.tolist()), bool, len(codes))
        wrong[word[~fits[which]]] = True
        covered = np.bincount(word, weights=self.lengths[ids], minlength=len(words)).astype(np.int64)
        wrong |= covered != ends - starts + 1
        bounds = np.searchsorted(word, np.arange(len(words) + 1))
        tokens = ids.tolist()
        return [self.rules.merge(text) if wrong[i] else tokens[bounds[i]:bounds[i + 1]] for i, text in enumerate(words)]

    def _plan(self, piece: str) -> list[str | int]:
        """The words of a piece and the ids of special tokens between them."""
        if "<" not in piece or self.special is None:
            return self.rules.words(piece)
        plan: list[str | int] = []
        at = 0
        for match in self.special.finditer(piece):
            plan += [*self.rules.words(piece[at:match.start()]), self.rules.special[match[0]]]
            at = match.end()
        return plan + self.rules.words(piece[at:])

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces of text that stand between white space."""
        plans = [self._plan(piece) for piece in pieces]
        used = {part for plan in plans for part in plan}
        new = [*(used - self.words.keys())]
        if len(self.words) + len(new) > MEMO:
            self.words = dict(self.specials)
            new = [*(used - self.words.keys())]
        self.words.update(zip(new, (pack(f"<{len(ids)}I", *ids) for ids in self.encode_words(new))))
        self.pieces.update(zip(pieces, [b"".join(map(self.words.__getitem__, plan)) for plan in plans]))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text. White space separates words and gives no tokens."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        used = set().union(*split)
        new = used - self.pieces.keys()
        if len(self.pieces) + len(new) > MEMO:
            self.pieces, new = {}, used
        self._learn([*new])
        for parts in split:
            yield np.frombuffer(b"".join(map(self.pieces.__getitem__, parts)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included: files without a decoder join tokens by spaces."""
        return " ".join(map(self.spelled.__getitem__, ids.tolist()))


_encoders: dict[str, SpeculativeEncoder] = {}


def encoder(path: str) -> SpeculativeEncoder:
    """The encoder of a vocabulary file, built once in each worker."""
    if path not in _encoders:
        _encoders[path] = SpeculativeEncoder(load_rules(path))
    return _encoders[path]


def groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, in groups of bounded length; null is an empty text."""
    group: list[str] = []
    held = 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= GROUP_CHARS:
            yield group
            group, held = [], 0
    if group:
        yield group


DIGEST = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                     StructField("decoded_sha256", StringType())])


def digest_column(column: str, vocabulary: str) -> Column:
    """Number of tokens, and digests of the ids (little-endian, 32 bits) and of the decoded text."""
    @F.pandas_udf(DIGEST)
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(vocabulary)
        for batch in texts:
            rows = [(len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                    for group in groups(batch) for ids in bpe.encode(group)]
            yield pd.DataFrame(rows, columns=DIGEST.names)

    return digest(column)


def encode_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every text and decode it again: ``doc_id``, ``ids``, ``decoded``.

    Null and empty texts have no ids; repeated rows are encoded alike; an empty table
    gives no rows. Results leave a worker after every ``GROUP_CHARS`` characters, so it holds few of
    them, and one very long text at most. ``vocabulary`` defaults to the word vocabulary in TOKENIZER_DIR.
    """
    path = vocabulary or tokenizer_path(VOCABULARY)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for batch in batches:
            at = 0
            for group in groups(batch.column("text").to_pylist()):
                size, ids = len(group), [*bpe.encode(group)]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view("int32")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, size), lists, pa.array(map(bpe.decode, ids), pa.string())],
                                                 ["doc_id", "ids", "decoded"])
                at += size

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document in ``folder``."""
    documents = read(spark, folder, "documents")
    return documents.select("doc_id", digest_column("text", tokenizer_path(VOCABULARY)).alias("d")).select("doc_id", "d.*")
