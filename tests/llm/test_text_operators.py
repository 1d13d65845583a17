"""Row-by-row operators against the tokenizers library and plain Python."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlark.llm import bpe, personal_data, quality, token_counts, token_files
from ledgerlark.llm.merges import tokenizer_path

TEXTS = [None, "", "  ", "\n\n", "It's 12 o'clock, isn't it?", "a<|endoftext|> b <|startoftext|>", "ÉTÉ İΣΣ été 日本語 👩‍👩‍👧", "x\x1cy\x85z\0 a\0",
         "aaaa" * 500, "word   gap \t end  ", "The the THE\nthe"]
#: signs that sit on the borders of words, numbers, white space and special tokens
signs = st.text(alphabet="abcdeéthinger'<|endoftx> \n\t!?.,ßΣ1٣\0 　", max_size=60)


def library(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path(name))


WORDS, BYTES = library(bpe.VOCABULARY), library(token_files.VOCABULARY)


@settings(max_examples=200, deadline=None)
@given(st.lists(signs, max_size=8))
def test_encoders_and_counter_equal_the_library(texts):
    texts = [*texts, *(text or "" for text in TEXTS)]
    encoder = bpe.encoder(tokenizer_path(bpe.VOCABULARY))
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = WORDS.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert encoder.decode(ids) == WORDS.decode(expected, skip_special_tokens=False)
    expected = [found.ids for found in BYTES.encode_batch(texts, add_special_tokens=False)]
    path = tokenizer_path(token_files.VOCABULARY)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in token_files.piece_encoder(path).encode(texts)] == expected
    assert token_counts.counter(path).count(texts).tolist() == [*map(len, expected)]


def frame(spark, texts):
    """Rows with a clashing column and null ids, languages and sources."""
    rows = [(None if i == 1 else i, text, None if i % 3 else "en", "s" if i % 2 else None, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids int")


def test_encode_and_count_documents(spark):
    docs = frame(spark, TEXTS)
    for row in bpe.encode_documents(docs).collect():
        if row.doc_id is not None:
            assert row.ids == WORDS.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
    for row in token_counts.count_tokens(docs, limit=5).filter("doc_id is not null").collect():
        n = len(BYTES.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((TEXTS[row.doc_id] or "").encode()), n > 5)
    assert bpe.encode_documents(docs.limit(0)).count() == token_counts.count_tokens(docs.limit(0)).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(i * 7 % 50, f"text {i} " * i) for i in range(50)] + [(50, None)], "doc_id long, text string").repartition(5)
    token_files.write_token_files(docs, f"{tmp_path}/tokens")
    rows = token_files.read_token_files(spark, f"{tmp_path}/tokens").withColumn("crc", token_files.crc32("ids")).orderBy("doc_id").collect()
    texts, before = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    assert [r.doc_id for r in rows] == [*range(51)]
    for row in rows:
        ids = [*BYTES.encode(texts[row.doc_id], add_special_tokens=False).ids, 0]
        assert (row.ids, row.start, row.n_tokens, row.crc) == (ids, before, len(ids), zlib.crc32(np.array(ids, "<u4")))
        before += len(ids)
    token_files.write_token_files(docs.limit(0), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_repeated_words_and_lines():
    words = b"a b c d e f g h x a b c d e f g h i".split()
    assert quality.repeated_words(words) == 16
    assert quality.repeated_words(b"a ".split() * 9) == 9
    assert quality.repeated_words(b"a b c".split()) == 0
    assert quality.repeated_lines(b"one\n\n\ntwo\none\n \n \none") == 2


def test_quality_rejects_outliers_of_their_group(spark):
    # invented prose, with symbols in every document of one source and in few of the other
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(i, clean + f" end {i}.", "en", "plain") for i in range(300)] + [(i, clean.replace(" ", " ## ") + f" {i}", "en", "code") for i in range(300, 600)]
    rows += [(600, clean.replace(" ", " ## "), "en", "plain"), (601, "too short", "en", "plain"), (602, None, None, None), (603, "la " * 50, "en", "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("row", quality.F.lit(1))
    report = {r.doc_id: r for r in quality.quality_report(docs).collect()}
    assert len(report) == 604 and all(report[i].kept for i in range(600))
    assert not report[600].base_failed and not any(report[i].kept for i in range(600, 604))
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and good.count() == 600
    assert quality.quality_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [30, 199, 201])
def test_a_small_group_is_judged_by_its_own_kind(spark, n):
    # invented prose and a source of tables, which is kept whether it has few documents or many
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))
    rows = [(i, f"{clean} {i}", "en", "plain") for i in range(400)] + [(1000 + i, clean.replace(" ", " | ", 12) + f" {i}", "en", "tables") for i in range(n)]
    report = quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert report.filter("not kept").count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits[::-1])]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def test_personal_data_equals_plain_patterns(spark):
    import random
    # made-up addresses and numbers, joined at random so that they touch and overlap
    parts = ["a@b.c", "_x@d.e", "@", "4111111111111111", "4111 1111-1111 1111", "0.2.3.4", "256.1.1.1", "+49 (30) 1234-5678", ".", "5", "é", "😀",
             " ", "+", "-", "%", "x", "00255.0.0.1", "1.2.3.4.5.6.7.8", "\n"]
    pick = random.Random(3)
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(600)), "a@b.c " * 1500, "1 " * 20000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in personal_data.personal_data(docs).collect():
        text = texts[row.doc_id] or ""
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == spans
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(kind) for s in spans) for kind in PLAIN]


def test_terms_that_reveal_an_entity_are_masked(spark):
    # an invented person whose name stands by one address only
    rows = [(i, f"note {i} the Zanzibar, project zan@x.org works today", 1) for i in range(6)] + [(i, f"the works today note project {i}", 1) for i in range(6, 50)]
    docs = spark.createDataFrame(rows + [(50, None, 1)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0].text == "note 0 the [TERM], project [EMAIL] works today" and masked[0].n_chars == len(masked[0].text)
    assert masked[20].text == rows[20][1] and masked[50].text is None and len(masked) == 51
    assert personal_data.mask_personal_data(docs.limit(0)).count() == 0


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    # an invented person with a short name and a user name, also named far from the address and without it
    far = "works today note project " * 10
    rows = [(i, f"note {i} Ede zan7 zan@x.org works {far}by Ede") for i in range(6)] + [(6, "note by Ede, zan7 today")] + [(i, f"note {i} by {far}") for i in range(7, 200)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert masked[0] == f"note 0 [TERM] [TERM] [EMAIL] works {far}by [TERM]"
    assert masked[6] == "note by [TERM], [TERM] today" and masked[9] == rows[9][1]
