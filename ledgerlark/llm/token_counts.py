"""Token counts from a tokenizer compiled to finite-state transducers.

The merge rules become a transducer over the symbols of a word. Its states say which
tokens could still end ahead, and each transition says how many tokens the word's
encoding gains (or loses) with that symbol. States are built when first reached.

A text is a sequence of runs of white space and of other signs. Each run maps the state
before it (is a space waiting to join the next word?) to a state and a count. These maps
are composed pairwise in a parallel scan, all texts of a batch together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlark.llm.bpe import groups
from ledgerlark.llm.merges import MergeRules, load_rules, tokenizer_path
from ledgerlark.llm.tables import read

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: White space as the split pattern of the vocabulary sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of other signs takes a single space before it along.
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+")
SPACE_RUN = re.compile(f"[{SPACE}]+")
WAITING = re.compile(f"[{SPACE}] [^{SPACE}]")
#: Put before a run of white space that ends its text; no other run begins so and ends in white space.
LAST = "."
#: Transitions that one worker remembers at most, and words and runs with their counts.
MOVES, MEMO = 600_000, 500_000
SYMBOLS = 1 << 9


class CountingTransducer:
    """Counts the tokens of words by state transitions."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.trie: dict[int, int] = {}
        self.accepts: dict[int, int] = {}
        for token, i in rules.ids.items():
            node = 0
            for symbol in token:
                node = self.trie.setdefault(node * SYMBOLS + ord(symbol), len(self.trie) + 1)
            self.accepts[node] = i
        self._reset()

    def _reset(self) -> None:
        # a state holds, for every position where a token may still begin: the trie node
        # reached from there, the last token before it, and the count up to it less the count so far
        self.states = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _move(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change of the count. Of all tokens that may end here, exactly one fits."""
        open_matches, last, gain = [], -1, 0
        for node, before, behind in self.states[state]:
            reached = self.trie.get(node * SYMBOLS + symbol)
            if reached is None:
                continue
            open_matches.append((reached, before, behind))
            token = self.accepts.get(reached)
            if token is not None and self.rules.fits(before, token):
                last, gain = token, behind + 1
        key = (*((node, before, behind - gain) for node, before, behind in open_matches), (0, last, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        return number, gain

    def count(self, word: str) -> int:
        """Tokens of one word in byte symbols."""
        if len(self.moves) > MOVES:
            self._reset()
        state = total = 0
        for symbol in map(ord, word):
            move = self.moves.get(state * SYMBOLS + symbol)
            if move is None:
                move = self.moves[state * SYMBOLS + symbol] = self._move(state, symbol)
            state, gain = move
            total += gain
        return total


def compose(gains: np.ndarray, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Total gain of each text from state 0. Row ``i`` maps the state before run ``i`` to a gain and a state.

    ``lengths`` has the number of runs of each text. Neighbouring maps are composed
    until one is left for each text, in as many steps as the longest text has doublings.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    while len(text) > len(lengths) or (len(text) and (np.diff(text) == 0).any()):
        starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        place = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
        left = np.flatnonzero(place % 2 == 0)
        paired = left[(left + 1 < len(text))]
        paired = paired[text[np.minimum(paired + 1, len(text) - 1)] == text[paired]]
        after = states[paired]
        gains[paired] += np.take_along_axis(gains[paired + 1], after, axis=1)
        states[paired] = np.take_along_axis(states[paired + 1], after, axis=1)
        gains, states, text = gains[left], states[left], text[left]
    total = np.zeros(len(lengths), dtype=np.int64)
    total[text] = gains[:, 0]
    return total


class TokenCounter:
    """Counts tokens like the ``tokenizers`` library, for a byte-level vocabulary that keeps white space."""

    def __init__(self, rules: MergeRules):
        if rules.marks_ends:
            raise ValueError("the vocabulary must keep white space")
        self.rules = rules
        self.words = CountingTransducer(rules)
        self.special = re.compile("|".join(map(re.escape, rules.special))) if rules.special else None
        #: tokens of words; of runs; of runs that a waiting space joins
        self.known: dict[str, int] = {}
        self.alone: dict[str, int] = {}
        self.joined: dict[str, int] = {}

    def _tokens(self, text: str) -> int:
        words = self.rules.words(text) if text else []
        for word in words:
            if word not in self.known:
                self.known[word] = self.words.count(word)
        return sum(map(self.known.__getitem__, words))

    def _learn(self, memo: dict[str, int], runs: set[str], before: str = "") -> None:
        """Add what each run emits. Of white space, the last sign stands apart, and a space joins the next word."""
        for run in runs - memo.keys():
            if not SPACE_RUN.match(run[-1]):
                memo[run] = self._tokens(before + run)
            elif run[0] == LAST:
                memo[run] = self._tokens(run[1:])
            else:
                memo[run] = self._tokens(run[:-1]) + (0 if run[-1] == " " else self._tokens(run[-1]))

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special strings in a text count as one token each."""
        parts, owner, extra = [], [], np.zeros(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            pieces = self.special.split(text) if self.special and "<" in text else [text]
            extra[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        split = [RUNS.findall(part) for part in parts]
        joined: set[str] = set()
        for part, runs in zip(parts, split):
            if WAITING.search(part):
                joined.update(run for space, run in zip(runs, runs[1:]) if space[-1] == " ")
            if runs and SPACE_RUN.match(runs[-1][-1]):
                runs[-1] = LAST + runs[-1]
        alone = set().union(*split)
        if max(map(len, (self.known, self.alone, self.joined))) + len(alone | joined) > MEMO:
            self.known, self.alone, self.joined = {}, {}, {}
        self._learn(self.alone, alone)
        self._learn(self.joined, joined, " ")
        flat = [run for runs in split for run in runs]
        column = lambda function, *values: np.fromiter(map(function, flat, *map(repeat, values)), dtype=np.int64, count=len(flat))
        gains = np.stack([column(self.alone.get, 0), column(self.joined.get, 0)], axis=1)  # 0 in states that a run can't meet
        states = np.stack([column(str.endswith, " "), np.zeros(len(flat), dtype=np.int64)], axis=1)
        lengths = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        return extra + np.bincount(owner, weights=compose(gains, states, lengths), minlength=len(texts)).astype(np.int64)


_counters: dict[str, TokenCounter] = {}


def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, compiled once in each worker."""
    if path not in _counters:
        _counters[path] = TokenCounter(load_rules(path))
    return _counters[path]


def token_count_column(column: str, vocabulary: str) -> Column:
    @F.pandas_udf(LongType())
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = counter(vocabulary)
        for batch in texts:
            yield pd.Series(np.concatenate([*map(compiled.count, groups(batch)), np.zeros(0, dtype=np.int64)]))

    return tokens(column)


def count_tokens(documents: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of every document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    Null and empty texts have 0 bytes and tokens; repeated rows are counted alike; an
    empty table gives no rows. ``vocabulary`` defaults to the byte vocabulary in TOKENIZER_DIR.
    """
    tokens = token_count_column("text", vocabulary or tokenizer_path(VOCABULARY))
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document in ``folder``."""
    return count_tokens(read(spark, folder, "documents"))
