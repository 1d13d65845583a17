"""Token alignment against whole texts encoded by the libraries."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlark.llm.alignment import BYTES, PIECES, align_tokens
from ledgerlark.llm.merges import byte_symbols
from ledgerlark.llm.pair_index import PairIndex

SIGNS = ["a", "the", "Th", "'s", "é", "ß", "日本", "🙂", "1", "23", ".", "<0x0A>", "<|endoftext|>", "<s>", " ", " ", "  ", "\n", "\r\n",
         "\t", "\xa0", " ", "\x1f", "\x85", "\0", "_", ")", ";\r", "-", "​"]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTES))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    code = {symbol: byte for byte, symbol in byte_symbols().items()}
    found = []
    for text in texts:
        if not text:
            found.append([])
            continue
        one, two = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelled = ([bytes(code[s] for s in a.id_to_token(i)) for i in one],
                   [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in two])
        if any(b"".join(parts) != (" " + text).encode() for parts in spelled):
            found.append([])
            continue
        ends = [np.cumsum([len(part) for part in parts]).tolist() for parts in spelled]
        both, groups = sorted(set(ends[0]) & set(ends[1])), []
        for low, high in zip([0, *both], both):
            groups.append([[i for i, end in zip(ids, at) if low < end <= high] for ids, at in zip((one, two), ends)])
        found.append(groups)
    held = Counter(pair for groups in found for pair in {(x, y) for g in groups for x in g[0] for y in g[1]})
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    rows = []
    for groups in found:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                     sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
                     ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)))
    return rows


@pytest.mark.parametrize("part", [2_000_000, 150])
def test_alignment_equals_whole_texts(spark, part):
    pick = random.Random(8)
    # made-up texts of odd signs
    texts = ["".join(pick.choices(SIGNS, k=pick.randrange(1, 40))) for _ in range(400)]
    texts += [None, "", " ", "  ", "\n", "a ", "a▁b", "one two", "one two", "x" * 5000, "word " * 5000]
    rows = [(i % 300 if i % 9 else None, text) for i, text in enumerate(texts)] + [(7, "one two"), (7, "one two")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_a", "2 as text_hash")
    found = [tuple(r) for r in align_tokens(frame, part=part).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()]
    expected = [(i, *row) for (i, _), row in zip(rows, brute_force([text for _, text in rows]))]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    index = PairIndex(keys[::2])
    assert np.array_equal(np.sort(index.numbers(keys[::2])), np.arange(len(keys[::2])))
    assert (index.numbers(keys[1::2]) == -1).all()
    assert PairIndex(keys[:0]).numbers(keys[:3]).tolist() == [-1] * 3
