"""Licence notices in documents: a trained paragraph classifier, confirmed by comparison with templates.

The classifier is a sparse logistic regression on words and word pairs. It is trained on
template notices set among paragraphs of the corpus, with those paragraphs alone as the
class of everything else. How sure it must be is set on held-out paragraphs. A finding
is confirmed if the paragraph holds 80 % of the five-word shingles of one of the
family's templates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read, stored

OTHER = "other"
#: Documents whose paragraphs the classifier is trained on, at most.
SAMPLE_DOCUMENTS = 400
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: The threshold is at least this, and above what held-out paragraphs without a notice reach.
LEAST_CONFIDENCE = 0.5

#: Names and short identifiers by licence family.
NAMES = {
    "MIT": (["MIT License", "MIT"], ["MIT"]),
    "Apache": (["Apache License, Version 2.0", "Apache License"], ["Apache-2.0"]),
    "GPL": (["GNU General Public License", "GNU General Public License, version 3", "GNU GPL"], ["GPL-3.0-or-later", "GPL-2.0-only"]),
    "BSD": (["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"], ["BSD-3-Clause", "BSD-2-Clause"]),
    "MPL": (["Mozilla Public License", "Mozilla Public License, v. 2.0"], ["MPL-2.0"]),
    "CC-BY": (["CC BY 4.0", "Creative Commons Attribution 4.0 International"], ["CC-BY-4.0"]),
    "CC-BY-SA": (["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"], ["CC-BY-SA-4.0"]),
    "CC-BY-NC": (["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"], ["CC-BY-NC-4.0"]),
}
#: What notices say around a name, and around an identifier.
PHRASES = ["Licensed under {}.", "Licensed under the {}.", "Released under {}.", "Released under the {}.", "Available under {}.",
           "This work is licensed under a {} License.", "This project is licensed under the terms of the {}."]
IDENTIFIED = "SPDX-License-Identifier: {}"
#: Sentences of the licences and of the notices that they ask for.
SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution."],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    OTHER: ["All rights reserved.", "A driving license is required.", "Licensed under separate terms.", "The license was granted by the city.",
            "You need permission to use this software.", "Licensed premises are open to the public.", "Available under the counter.",
            "Released under pressure from the public.", "This work is under way."],
}
TEMPLATES = {family: [phrase.format(name) for phrase in PHRASES for name in names] + [IDENTIFIED.format(i) for i in ids] + SENTENCES.get(family, [])
             for family, (names, ids) in NAMES.items()} | {OTHER: SENTENCES[OTHER]}


def words_of(text: str) -> Column:
    """Lower-case runs of letters; version numbers don't matter."""
    return F.array_remove(F.split(F.lower(F.col(text)), r"[^\p{L}]+"), "")


def paragraphs(documents: DataFrame) -> DataFrame:
    """The paragraphs of each document, numbered from 1. Lines are joined unless a sentence ends with them or a blank line follows."""
    pieces = F.split("text", r"(?<=[.!?:])[ \t\r]*\n|\n[ \t\r]*\n")
    return documents.select("doc_id", F.posexplode(pieces).alias("at", "text")).select(
        "doc_id", (F.col("at") + 1).alias("paragraph"), "text").filter(F.col("text").rlike(r"\p{L}"))


def runs_of(text: str) -> list[str]:
    """All runs of five words of a template, between spaces; a shorter one is one run."""
    words = text_words(text)
    return sorted({f" {' '.join(words[i:i + SHINGLE_WORDS])} " for i in range(max(1, len(words) - SHINGLE_WORDS + 1))})


def templates(spark: SparkSession) -> DataFrame:
    rows = [(family, text, runs_of(text)) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, notice string, runs array<string>")


def most_held(templates: str, text: str) -> Column:
    """The largest share of a template's runs that a text holds. The text is split into words once, for all templates."""
    spaced = F.array(F.concat(F.lit(" "), F.array_join(words_of(text), " "), F.lit(" ")))
    share = lambda words, runs: F.size(F.filter(runs, lambda run: F.contains(words, run))) / F.size(runs)
    return F.get(F.transform(spaced, lambda words: F.array_max(F.transform(templates, lambda runs: share(words, runs)))), F.lit(0))


def training_rows(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``family``, ``text``: each notice alone and beside whole paragraphs of the sampled documents.

    The sample is chosen by id, before any text is read. Paragraphs that hold a notice themselves are left out.
    """
    notices = templates(documents.sparkSession)
    chosen = documents.select(F.col("doc_id").alias("chosen_id")).dropna().distinct().orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(sample)
    texts = documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"), "left_semi")
    known = F.broadcast(notices.filter(F.col("family") != OTHER).agg(F.collect_list("runs").alias("known")))
    plain = paragraphs(texts).select(F.col("text").alias("near"), F.lit(1).alias("one")).join(known.withColumn("one", F.lit(1)), "one").filter(
        most_held("known", "near") < SIMILARITY)
    slots = notices.count()
    slot = lambda *keys: F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    numbered = notices.withColumn("slot", F.row_number().over(Window.orderBy("family", "notice")) - 1)  # the templates alone
    mixed = (plain.withColumn("slot", F.explode(F.array(slot("near"), slot("near", F.lit(1)))))
             .join(F.broadcast(numbered), "slot").select("family", F.concat_ws(" ", "near", "notice").alias("text")))
    alone = notices.select("family", F.col("notice").alias("text"))
    return alone.unionByName(mixed).unionByName(plain.select(F.lit(OTHER).alias("family"), F.col("near").alias("text")))


def train(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[PipelineModel, list[str], float]:
    """The fitted model, its families by index, and the confidence that a finding needs."""
    rows = stored(training_rows(documents, sample).coalesce(8), "licence-training")
    words = [w for texts in TEMPLATES.values() for text in texts for w in [text_words(text)]]
    vocabulary = sorted({gram for w in words for gram in [*w, *map(" ".join, zip(w, w[1:]))]})
    families = list(TEMPLATES)
    split = SQLTransformer(statement="SELECT *, array_remove(split(lower(text), '[^\\\\p{L}]+'), '') AS words FROM __THIS__")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__")
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features", binary=True)
    regression = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=5e-4, maxIter=100, labelCol="label")
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    labelled = rows.withColumn("label", label.cast("double"))
    held_out = F.pmod(F.xxhash64("text", F.lit(2)), F.lit(4)) == 0
    model = Pipeline(stages=[split, NGram(n=2, inputCol="words", outputCol="pairs"), both, counts, regression]).fit(
        labelled.filter(~held_out | (F.length("text") < 120)))
    wrong = best_family(model.transform(labelled.filter(held_out & (F.col("family") == OTHER))), families)
    highest = wrong.filter(F.col("guess") != OTHER).agg(F.max("probability")).first()[0] or 0.0
    return model, families, min(0.95, max(LEAST_CONFIDENCE, highest))


def text_words(text: str) -> list[str]:
    """The words of a template, cut as ``words_of`` cuts them."""
    return "".join(c if c.isalpha() else " " for c in text.lower()).split()


def best_family(scored: DataFrame, families: list[str]) -> DataFrame:
    """Replace the model's columns by ``guess`` and its ``probability``."""
    chances = vector_to_array("probability")
    guess = F.element_at(F.array(*map(F.lit, families)), (F.col("prediction") + 1).cast("int"))
    return scored.withColumns({"guess": guess, "chance": F.array_max(chances)}).drop(
        "probability", "rawPrediction", "prediction", "features", "grams", "pairs", "words").withColumnRenamed("chance", "probability")


def find_licences(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``paragraph``, ``family``, ``probability``, ``similarity``, ``confirmed``.

    Every paragraph is scored, however long. Those that the classifier isn't sure of have the family ``unknown``. Paragraphs of
    the class of everything else, and null and empty texts, give no rows. Repeated rows
    are reported each. Without any document the result is empty.
    """
    model, families, needed = train(documents, sample)
    guessed = best_family(model.transform(paragraphs(documents)), families).filter(F.col("guess") != OTHER)
    by_family = templates(documents.sparkSession).groupBy("family").agg(F.collect_list("runs").alias("templates"))
    compared = guessed.join(F.broadcast(by_family), F.col("guess") == F.col("family"))  # one row per family
    similarity = most_held("templates", "text")
    sure = F.col("probability") >= needed
    return compared.select("doc_id", "paragraph", F.when(sure, F.col("guess")).otherwise("unknown").alias("family"), "probability",
                           similarity.alias("similarity"), (sure & (similarity >= SIMILARITY)).alias("confirmed"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices of every document in ``folder``."""
    return find_licences(read(spark, folder, "documents"))
