"""Operators that compare documents with each other or with lists, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlark.llm import decontamination, licences, simhash, url_filter
from ledgerlark.llm.components import connected_components

SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(seed, n):
    """Invented words that don't repeat by chance."""
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=4)) for _ in range(n)]


def classes(nodes, links):
    root = {n: n for n in nodes}
    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_connected_components(spark):
    pick = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(pick.randrange(100), pick.randrange(100)) for _ in range(60)] + [(7, 7), (200, 201), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = classes({n for pair in links for n in pair}, links)
    alone = {n for n in expected if all(a == b for a, b in links if n in (a, b))}
    assert found == {n: r for n, r in expected.items() if n not in alone}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 3])
def test_close_pairs_finds_all(spark, bits):
    pick = random.Random(bits)
    values = {pick.getrandbits(64) for _ in range(60)}
    for value in [*values][:40]:  # neighbours at every distance up to five bits
        for n in range(6):
            changed = value
            for bit in pick.sample(range(64), n):
                changed ^= 1 << bit
            values.add(changed)
    signed = [v - (v >> 63 << 64) for v in values]
    found = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), bits).collect()}
    assert found == {(min(p), max(p)) for p in combinations(signed, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= bits}


def test_close_pairs_are_not_broadcast(spark):
    """Each fingerprint is tried under dozens of keys: many more rows than the size of its table suggests."""
    plan = simhash.close_pairs(spark.range(1000).withColumnRenamed("id", "fp"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_classes_of_near_duplicates_are_not_broadcast(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words and number "), F.col("id") % 30).alias("text"))
    plan = simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates(spark):
    base = prose(1, 400)
    edited = [*base[:200], "changed", *base[201:]]
    rows = [(5, " ".join(base)), (3, " ".join(base).upper()), (9, " ".join(edited)), (4, " ".join(prose(2, 300))), (7, None), (6, ""), (8, "one two"), (None, "one two"), (8, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fp", "2 as row")
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert len(found) == len(rows)
    prints = {i: int(f, 16) for i, f, _ in found}
    close = [(a, b) for a, b in combinations([i for i in prints if i is not None], 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = classes([i for i in prints if i is not None], close)
    assert all(c == expected[8 if i is None else i] for i, _, c in found)
    assert prints[7] == prints[6] == 0 and prints[3] == prints[5]
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([i for i, r in expected.items() if i == r] + [8])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_contained_items(spark):
    item, other, short = prose(3, 60), prose(4, 30), ["tiny", "item"]
    near = [w if i != 30 else "changed" for i, w in enumerate(item)]
    half = item[:35]
    long_text = prose(5, 5000)
    rows = [(1, " ".join(long_text[:2500] + item + long_text[2500:])), (2, " ".join(near).upper() + "!"), (3, " ".join(half)), (4, "Tiny item!"), (8, "a tiny item"), (5, None), (6, ""),
            (7, ", ".join(other)), (7, ", ".join(other)), (None, " ".join(other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as w0", "0 as hash")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, " ".join(short)), (4, None), (5, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(1, 1), (1, 5), (2, 1), (2, 5), (4, 3), (7, 2), (None, 2)}
    clean = decontamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 5, 6, 8]
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == len(rows)
    assert decontamination.contained_items(docs.limit(0), items).count() == 0


def test_licences(spark):
    sample = [(100 + i, " ".join(prose(i + 50, 30))) for i in range(150)]
    rows = [(1, "intro\nReleased under the MIT License."), (2, "a driving license is required"), (3, None), (4, ""), (5, "Licensed under the Apache License, Version 2.0."),
            (6, " ".join(prose(1, 20)) + " This work is licensed under the GNU General Public License, version 2."),
            (7, "_Licensed_ _under_ _the_ _Apache_ _License_, _Version_ _2.0_.")]
    docs = spark.createDataFrame(rows + sample, "doc_id long, text string").selectExpr("*", "1 as features", "2 as line")
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).filter("confirmed").collect()}
    assert found == {(1, 1, "MIT"), (5, 1, "Apache"), (6, 1, "GPL"), (7, 1, "Apache")}


HEADERS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "CC-BY-SA": "Text available under CC BY-SA 4.0.",
    "CC-BY": "Available under Creative Commons Attribution 4.0 International",
    "Apache": "// SPDX-License-Identifier: Apache-2.0",
}


def test_standard_notices_are_confirmed(spark):
    lines = lambda seed: ".\n".join(" ".join(prose(seed + i, 12)) for i in range(4)) + ".\n"
    rows = [(1000 + i, lines(9000 + 10 * i)) for i in range(150)]
    rows += [(i, lines(7000 + 10 * i) + notice + "\n\n" + lines(8000 + 10 * i)) for i, notice in enumerate(HEADERS.values())]
    rows += [(20, HEADERS["MIT"]), (20, HEADERS["MIT"]), (21, " ".join(prose(1, 20_000)) + ".\n" + HEADERS["BSD"]), (22, None), (23, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as family", "2 as paragraph")
    found = sorted((r.doc_id, r.family) for r in licences.find_licences(docs).collect() if r.confirmed)
    assert found == [*enumerate(HEADERS), (20, "MIT"), (20, "MIT"), (21, "BSD")]


def test_url_filter(spark):
    day = lambda n: dt.date(2026, 1, n)
    entries = [("bad.com", day(5), True), ("bad.com", day(10), False), ("BAD.com", day(20), True), ("sub.bad.com", day(12), True), ("x.org", day(3), True), ("x.org", day(3), False), (None, day(1), True)]
    urls = ["http://bad.com/a", "https://u:p@Sub.Bad.com:80/x?y", "http://notbad.com", "ftp://x.org.", "nonsense", None, "http://" + "a." * 200 + "bad.com/"]
    rows = [(url, None if n == 31 else day(n)) for url in urls for n in range(1, 32)]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "url string, fetched_at date").selectExpr("*", "1 as host"),
                                   spark.createDataFrame(entries, "domain string, dated date, listed boolean"))
    def blocked(url, at):
        host = {0: "bad.com", 1: "sub.bad.com", 2: "notbad.com", 3: "x.org", 6: "bad.com"}.get(urls.index(url))
        bad = at is not None and host in ("bad.com", "sub.bad.com") and (day(5) <= at < day(10) or at >= day(20))
        return bad or at is not None and (host == "sub.bad.com" and at >= day(12) or host == "x.org" and at >= day(3))
    result = found.collect()
    assert len(result) == len(rows)
    assert all(r.verdict.blocked == blocked(r.url, r.fetched_at) for r in result)
