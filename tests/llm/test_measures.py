"""Fingerprints, text measures and contained items against their definitions in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash

from ledgerlark.llm import decontamination, quality, simhash

SIGNS = ["a", "B", "the", "The", "é", "#", "*", "|", "ÀB", " ", "  ", "\n", "\t", "\x0b", "\xa0", "\x1f", "one two", "日本", "\n\n"]


def texts(seed, n=300):
    pick = random.Random(seed)
    line = "a line that comes again"
    return ["", " ", "a", "a b", "\n"] + ["".join(pick.choices([*SIGNS, " ", " ", line], k=pick.randrange(1, 60))) for _ in range(n)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_fingerprint(text, size=3):
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    if not found:
        return 0
    shingles = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_definition(monkeypatch):
    sample = texts(1)
    assert [simhash.fingerprint(t) % 2 ** 64 for t in sample] == [plain_fingerprint(t) for t in sample]
    monkeypatch.setattr(simhash, "BLOCK", 7)  # texts longer than a block
    assert [simhash.fingerprint(t) % 2 ** 64 for t in sample] == [plain_fingerprint(t) for t in sample]


def test_measures_by_definition():
    for text in texts(2):
        found = words(text)
        lines = [line for line in text.split("\n")]
        again = sum(bool(words(line)) and line in lines[:i] for i, line in enumerate(lines))
        windows = [tuple(found[i:i + 8]) for i in range(len(found) - 7)]
        counts = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        measured = dict(zip(quality.MEASURES, quality.measure_text(text)))
        assert (measured["n_words"], measured["word_chars"], measured["n_symbols"], measured["n_dup_lines"], measured["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)), repr(text)


@pytest.mark.parametrize("seed", [5, 6])
def test_contained_items_by_definition(spark, seed):
    pick = random.Random(seed)
    vocabulary = [f"w{chr(97 + i)}" for i in range(12)]
    phrase = lambda n: [pick.choice(vocabulary) for _ in range(n)]
    items = {i: phrase(pick.choice([1, 3, 4, 5, 6, 9, 15, 30])) for i in range(40)}
    documents = {}
    for i in range(80):
        item = list(items[pick.randrange(40)])
        for _ in range(pick.randrange(3)):
            item[pick.randrange(len(item))] = "changed"
        documents[i] = item if i % 4 == 0 else phrase(pick.randrange(40)) + item + phrase(pick.randrange(40))
    documents |= {100 + i: item for i, item in items.items()}
    runs = lambda w: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    expected = {(d, i) for d, text in documents.items() for i, item in items.items() if len(runs(item) & runs(text)) >= 0.8 * len(runs(item))}
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string")
    found = decontamination.contained_items(frame(documents, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
