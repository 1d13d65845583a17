"""Personal data: find it by pattern, and find the terms around it that would give it away.

E-mail and IP addresses, card and phone numbers are protected entities. A term that stands
near an entity again and again, and hardly anywhere else in the corpus, tells a reader what
was masked. Its disclosure is the pointwise mutual information of term and entity as a
share of the entity's own information content; terms above a threshold are masked too.
All counts are of distinct texts, so copies of one document are no evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import bounded, read, stored

#: Share of an entity's information that a term may reveal, and texts that must show both.
DISCLOSURE = 0.8
MIN_TEXTS = 3
#: Characters on each side of an entity in which terms are looked for.
CONTEXT = 80
TERM = r"(?<=[^\p{L}\p{N}])[\p{L}\p{N}]++(?=[^\p{L}\p{N}])"

#: Kind -> a cheap sign that a text may hold one, and the pattern. Possessive quantifiers
#: and look-behinds keep the time linear in long runs of letters or digits.
PATTERNS = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": (r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def located(text: Column, pattern: Column | str, kind: str, offset: Column | int = 0) -> Column:
    """All matches with their positions in code points, from the texts between and of the matches."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(offset).cast("int").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(pairs, lambda pair: pair["value"].isNotNull()), start, add, lambda state: state["spans"])


def luhn(digits: Column) -> Column:
    """Whether the digits have the check digit of a card number."""
    def worth(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_spans(text: str) -> Column:
    """Spans of personal data by kind, then start."""
    value, none = F.coalesce(F.col(text), F.lit("")), F.array().cast(SPAN)

    def spans(kind: str) -> Column:
        sign, pattern = PATTERNS[kind]
        valid = F.filter(located(value, pattern, kind), lambda span: is_valid(kind, span["value"]))
        return F.when(value.rlike(sign), valid).otherwise(none)

    return F.concat(*map(spans, PATTERNS))


def revealing_spans(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Every occurrence of terms that give an entity away: ``text_hash``, ``terms`` (spans outside entities).

    ``found`` has ``text_hash``, ``text`` and the non-empty ``spans`` of texts with personal
    data; ``texts`` has ``text_hash`` and ``text`` of all documents.
    """
    padded = F.concat(F.lit(" "), F.col("text"), F.lit(" "))

    def surroundings(span: Column) -> Column:
        left = F.greatest(span["start"] - CONTEXT, F.lit(0))
        return F.struct(F.lower(span["value"]).alias("entity"), left.alias("left"), span["end"].alias("end"),
                        F.substring(padded, left + 1, span["start"] + 1 - left).alias("before"),
                        F.substring(padded, span["end"] + 2, F.lit(CONTEXT)).alias("after"))

    one = found.select("text_hash", F.explode(F.transform("spans", surroundings)).alias("e"))
    terms = F.concat(located(F.col("e.before"), TERM, "term", F.col("e.left") - 1), located(F.col("e.after"), TERM, "term", F.col("e.end")))
    near = stored(one.select("text_hash", "e.entity", F.explode(terms).alias("t")).select("text_hash", "entity", F.lower("t.value").alias("term")).distinct(),
                  "terms-near-entities")
    total = texts.select("text_hash").distinct().count()
    entities = near.select("entity", "text_hash").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    nearby = near.select("term", "text_hash").distinct().groupBy("term").agg(F.count("*").alias("n_near"))
    together = near.select("entity", "term", "text_hash").distinct().groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    # a term that stands near entities in more texts than this can't reach the threshold, however rare it is elsewhere
    most = F.col("n_both") * F.pow(F.lit(total) / F.col("n_entity"), F.lit(1 - DISCLOSURE))
    pairs = stored(together.filter(F.col("n_both") >= MIN_TEXTS).join(entities, "entity").join(nearby, "term")
                   .filter(F.col("n_near") <= most + 1e-6), "entity-terms")
    candidates = stored(pairs.select("term").distinct(), "candidate-terms")
    words = (texts.select("text_hash", F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{N}]+"))).alias("word"))
             .withColumn("term", F.lower("word")))
    met = stored(words.join(bounded(candidates), "term", "left_semi").distinct(), "candidate-words")
    everywhere = met.select("term", "text_hash").distinct().groupBy("term").agg(F.count("*").alias("n_term"))
    known = pairs.join(everywhere, "term")
    information = F.log2(F.lit(total) / F.col("n_entity"))
    shared = F.log2(F.col("n_both") * F.lit(total) / (F.col("n_term") * F.col("n_entity")))
    revealing = stored(known.filter((information > 0) & (shared >= DISCLOSURE * information)).select("term").distinct(), "revealing-terms")
    # a pattern of the words that a text has, as they are written there
    wanted = stored(met.join(bounded(revealing), "term", "left_semi").groupBy("text_hash").agg(
        F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.collect_set("word"), "|"), F.lit(r")(?![\p{L}\p{N}])")).alias("pattern")), "revealing-words")
    entities_of = found.select("text_hash", "spans").dropDuplicates(["text_hash"])
    hits = (texts.join(bounded(wanted), "text_hash").dropDuplicates(["text_hash"]).join(entities_of, "text_hash", "left")
            .select("text_hash", F.coalesce("spans", F.array().cast(SPAN)).alias("spans"), located(F.col("text"), F.col("pattern"), "term").alias("terms")))
    apart = lambda term: F.forall("spans", lambda span: (term["end"] <= span["start"]) | (span["end"] <= term["start"]))
    return hits.select("text_hash", F.filter("terms", apart).alias("terms"))


def with_spans(documents: DataFrame) -> DataFrame:
    """Every row with ``row`` (all columns), ``doc_id``, ``text``, ``base`` and ``terms`` (arrays of spans)."""
    rows = documents.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    spans = rows.withColumn("base", base_spans("text"))
    found = stored(spans.filter(F.size("base") > 0).select("text_hash", "text", F.col("base").alias("spans")).distinct(), "personal-data")
    terms = stored(revealing_spans(found, rows.select("text_hash", "text")), "revealing-spans")
    terms = terms.select(F.col("text_hash").alias("t_hash"), "terms")
    return spans.join(bounded(terms), F.col("text_hash") == F.col("t_hash"), "left").withColumn("terms", F.coalesce("terms", F.array().cast(SPAN)))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, counts by kind, ``base_sha256``, ``spans``.

    Positions are code points, ends exclusive. ``spans`` adds revealing terms (kind ``term``)
    to the entities. Null and empty texts have no spans; repeated rows get equal results;
    an empty table gives no rows.
    """
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_spans(documents).select("doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                                        listed(F.concat("base", "terms")).alias("spans"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets; ``n_chars``, if there is one, follows the text."""
    ordered = F.array_sort(F.transform(F.concat("base", "terms"), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        begin, end = span["start"], span["end"]
        gap = F.substring(F.col("text"), state["at"] + 1, begin - state["at"])
        new = F.when(begin >= state["at"], F.concat(state["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], end).alias("at"), new.alias("text"))

    masked = F.aggregate(ordered, start, replace, lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    clean = F.when(F.size(ordered) > 0, masked).otherwise(F.col("text"))
    rows = with_spans(documents).select("row", clean.alias("clean"), (F.size(ordered) > 0).alias("changed"))
    value = {"text": F.col("clean")}
    if "n_chars" in documents.columns:
        value["n_chars"] = F.when(F.col("changed"), F.length("clean")).otherwise(F.col("row.n_chars")).cast(documents.schema["n_chars"].dataType)
    return rows.select(*(value.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data of every document in ``folder``."""
    return personal_data(read(spark, folder, "documents"))
