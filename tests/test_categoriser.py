import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from ledgerlark.operators import categoriser as cat


def history(spark, rows):
    return spark.createDataFrame(rows, "exp_id long, user_id long, date timestamp_ntz, exp_desc string, label string")


def test_lookups_break_ties_fixed(spark):
    d23, d24 = dt.datetime(2023, 3, 1), dt.datetime(2024, 3, 1)
    h = history(spark, [(1, 10, d23, "Cafe", "X"), (2, 10, d23, "Cafe", "X"), (3, 10, d24, "Cafe", "Y"),
                        (4, 10, d24, "Tie", "B"), (5, 10, d24, "Tie", "A"), (6, 10, d23, None, "Z"),
                        (7, 10, d24, "cafe", "Q")])
    freq = {r["exp_desc"]: (r["label"], r["rows"]) for r in cat.most_frequent(cat.label_frequency(h)).collect()}
    assert freq == {"Cafe": ("X", 2), "Tie": ("A", 1), "cafe": ("Q", 1)}
    recent = {r["exp_desc"]: (r["label"], r["exp_id"]) for r in cat.most_recent(h).collect()}
    assert recent["Cafe"] == ("Y", 3) and recent["Tie"] == ("A", 5) and None not in recent


def test_normalise(spark):
    df = spark.createDataFrame([("Groceries & Cafés",), ("  ",), ("Running_2 shoes!",)], "exp_desc string")
    got = {r["exp_desc"]: r["normalised"] for r in cat.normalised_descriptions(df).collect()}
    assert got == {"Groceries & Cafés": "groceri cafés", "  ": "", "Running_2 shoes!": "running_2 shoe"}


def test_tfidf_matches_brute_force(spark):
    corpus = [("a", "tea cup"), ("a", "tea cup"), ("b", "tea tea pot"), ("c", "x"), ("d", "pot lid")]
    df = spark.createDataFrame(corpus, "exp_desc string, normalised string")
    got = {(r["exp_desc"], r["term"]): r["weight"] for r in cat.tfidf_weights(df).collect()}
    n = len(corpus)
    docs = [[t for t in text.split() if len(t) >= 2] for _, text in corpus]
    dfreq = Counter(t for terms in docs for t in set(terms))
    want = {}
    for (desc, _), terms in zip(corpus, docs):
        raw = {t: c * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t, c in Counter(terms).items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(desc, t)] = v / norm
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_holdout_keeps_expense_rows_together(spark):
    rows = [(i, u, dt.datetime(2024, 1, 1), "d", "L") for i in range(400) for u in (1, 2)]
    out = cat.holdout_sides(history(spark, rows))
    per_exp = out.groupBy("exp_id").agg(F.countDistinct("side").alias("n")).where("n > 1").count()
    assert per_exp == 0
    share = out.where("side = 'test'").select("exp_id").distinct().count() / 400
    assert 0.18 < share < 0.32
    two = cat.holdout_sides(history(spark, [(1, 1, dt.datetime(2024, 1, 1), "d", "L"),
                                            (2, 1, dt.datetime(2024, 1, 1), "d", "L")]))
    assert {r["side"] for r in two.collect()} == {"train", "test"}


def test_model_beats_majority_and_round_trips(spark, tmp_path):
    # Made-up labelled descriptions for the test.
    words = {"Food: Groceries": ["market", "grocer", "bakery"], "Home: Rent": ["rent", "landlord"],
             "Trips: Taxi": ["cab", "taxi", "ride"]}
    rows = [(f"{w} {i % 7}", label) for label, ws in words.items() for w in ws for i in range(20)]
    train = spark.createDataFrame(rows, "exp_desc string, label string").withColumn(
        "normalised", cat.normalise(F.col("exp_desc")))
    model = cat.fit_categoriser(train)
    model.write().overwrite().save(str(tmp_path / "m"))
    from pyspark.ml import PipelineModel
    loaded = PipelineModel.load(str(tmp_path / "m"))
    scored = cat.score(loaded, train).select("label", "category", "confidence").collect()
    acc = sum(r["label"] == r["category"] for r in scored) / len(scored)
    assert acc > 0.9 and all(1 / 3 <= r["confidence"] <= 1 for r in scored)
