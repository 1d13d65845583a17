"""The whole pipeline over a small corpus in which every stage has something to do."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=3)) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(500, 40)
    # made up for the test, the address too
    rows = [(i, prose(i, 200)) for i in range(40)] + [
        (100, prose(3, 200)), (101, prose(4, 200).upper()), (102, "too short"), (103, "buy now " * 200), (104, None), (105, ""),
        (106, f"{prose(106, 100)} {item} {prose(107, 100)}"), (107, f"{prose(108, 150)} someone@example.org {prose(109, 50)}"),
        (None, prose(600, 200))]
    documents = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(40), 107, None}
    assert "example.org" not in found[107].decoded.replace("</w>", "").replace(" ", "")
    assert all(row.ids and row.decoded for row in found.values())


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
