"""The merge rules of a byte-pair tokenizer file: exact merging and checks of token pairs."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Stands for the tokenizer's end-of-word suffix inside symbols; never part of a text's symbols.
END = "\0"
#: Pair checks remembered by one worker at most; they are computed anew when forgotten.
MEMO = 1_000_000
#: Western letters, then punctuation: one word each, whatever the split pattern says of other signs.
PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[int, str]:
    """Each byte of UTF-8 as its visible symbol."""
    visible = {byte: chr(byte) for byte in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    return visible | {byte: chr(256 + n) for n, byte in enumerate(b for b in range(256) if b not in visible)}


class MergeRules:
    """Vocabulary and ranked merges of a ``tokenizers`` byte-pair file.

    Words are strings of the file's byte symbols. If the file marks word ends, the mark
    is written as ``END`` and the last symbol of every word carries it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        suffix = model.get("end_of_word_suffix") or ""
        mark = (lambda s: s[:-len(suffix)] + END if s.endswith(suffix) else s) if suffix else (lambda s: s)
        self.marks_ends = bool(suffix)
        self.ids = {mark(token): i for token, i in model["vocab"].items()}
        self.tokens = {i: token for token, i in self.ids.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(mark(a), mark(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.byte_symbols = byte_symbols()
        if self.marks_ends:
            del self.byte_symbols[0]  # END
        self._fits: dict[tuple[int, int], bool] = {}

    def symbols(self, word: str) -> list[str]:
        """The indivisible symbols of a word or token."""
        return [*word[:-2], word[-2:]] if word.endswith(END) else [*word]

    def merge(self, word: str) -> list[int]:
        """Exact encoding: always merge the pair of the lowest rank, the leftmost first."""
        parts, rank_of, never = self.symbols(word), self.ranks.get, len(self.ranks)
        ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
        while ranks:
            least = min(ranks)
            if least == never:
                break
            at = ranks.index(least)
            parts[at] += parts.pop(at + 1)
            ranks.pop(at)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), never)
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), never)
        return [self.ids[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side: merging their joined text gives them back.

        ``left`` is -1 at the start of a word. A word's encoding is exactly the one
        sequence of tokens that spells it and in which all neighbours fit.
        """
        known = self._fits.get((left, right))
        if known is None:
            pair = [right] if left < 0 else [left, right]
            known = self.merge("".join(self.tokens[i] for i in pair)) == pair
            if len(self._fits) >= MEMO:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def _visible(self, part: str) -> str:
        return part.encode().decode("latin-1").translate(self.byte_symbols)

    def words(self, text: str) -> list[str]:
        """The words that the tokenizer merges separately, in byte symbols, for a text without special tokens."""
        if plain := PLAIN.fullmatch(text):
            parts = [part.lstrip().lower() + END for part in plain.groups() if part] if self.marks_ends else plain.groups()
            return [self._visible(part) for part in parts if part]
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [word + END if self.marks_ends else word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


@lru_cache(maxsize=4)
def load_rules(path: str) -> MergeRules:
    """The rules of a file, read once in each worker."""
    return MergeRules(path)
