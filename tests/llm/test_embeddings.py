"""Near-duplicate embeddings against all cosines in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlark.llm.embeddings import linked_vectors, quantised, with_key


def brute_force(rows, threshold):
    """Links and smallest reachable id of every row, from the definition."""
    usable = lambda v: v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = {i: set() for i in range(len(rows))}
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if usable(a) and usable(b) and len(a) == len(b):
                a64, b64 = np.array(a, dtype=float), np.array(b, dtype=float)
                if a64 @ b64 / (np.linalg.norm(a64) * np.linalg.norm(b64)) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    result = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        result.append((rows[i][0], len(links[i]), min(ids) if ids else None))
    return result


@pytest.mark.parametrize("tile", [20, 1000])
def test_links_equal_all_cosines(spark, tile):
    rng = np.random.default_rng(tile)
    centres = rng.normal(size=(25, 16))
    near = np.repeat(centres, 6, axis=0) + rng.normal(size=(150, 16)) * rng.choice([0.05, 0.2, 0.3], size=(150, 1))
    rows = [(int(i), v.astype("float32").tolist()) for i, v in zip(rng.permutation(1000), near)]
    chain = [(2000 - i, [float(np.cos(i / 4)), float(np.sin(i / 4))]) for i in range(8)]  # each linked to its neighbours only
    odd = [(3000, None), (3001, []), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None, *[1.0] * 15]),
           (3005, [float("inf"), *[1.0] * 15]), (3006, [1.0] * 15), (3007, [1.0] * 16), (3008, [-1.0] * 16)]
    scaled = [(4000 + i, [1e-12 * x for x in v]) for i, (_, v) in enumerate(rows[:5])]
    rows += [*chain, *odd, *scaled, rows[0], rows[0], (None, rows[7][1]), (None, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as key", "'x' as norm")
    rounded = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = linked_vectors(frame, 0.95, tile).collect()
    order = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=order) == sorted(brute_force(rounded, 0.95), key=order)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_rounding_error_is_exact(spark):
    rng = np.random.default_rng(3)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(50, 24)))], "vec_id long, embedding array<double>")
    for row in quantised(with_key(frame).withColumn("whole", with_key(frame)["embedding"])).collect():
        unit = np.array(row.whole) / np.linalg.norm(row.whole)
        assert np.isclose(np.linalg.norm(unit - np.array(row.codes) * row.step), row.error)
        assert row.error <= row.step * np.sqrt(24) / 2 + 1e-12


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
