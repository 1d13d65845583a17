"""Expense-entry sheet: description cleaning, batch validation, share allocation, posting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.functions.dates import parse_sheet_date
from ledgerlark.functions.money import MONEY, parse_amount, round_cents
from ledgerlark.functions.text import CI, normalise_spacing, title_case
from ledgerlark.operators.dimensions import broadcast_if_small

# Cells an entry must have before its group's batch may be posted.
REQUIRED_CELLS = ("category", "currency", "description", "who_paid", "cost", "share")


#: Longest list of replacements written as one nested expression.
NESTED_RULES = 60


class RuleError(ValueError):
    """A cleaning rule whose pattern is not a valid regular expression."""


def _validated_rules(spark, rules: DataFrame, kind: str, regex: bool) -> list:
    """The ordered rules of one kind; regex patterns are compiled on the JVM first so a bad
    rule fails the job before any row is touched.  Rule lists are small, user-edited tables."""
    rows = rules.where(F.col("kind") == kind).orderBy("rule_order", "rule_id").select(
        "rule_id", "pattern", "replacement").collect()
    jre = spark._jvm.java.util.regex
    out = []
    for r in rows:
        if regex:
            try:
                jre.Pattern.compile(CI + r["pattern"])
            except Exception as exc:
                raise RuleError(f"rule {r['rule_id']}: invalid pattern {r['pattern']!r}") from exc
        out.append(r)
    return out


def _settled(spark, rewrites: list) -> list[tuple[str, str]]:
    """Each rewrite pattern with the text that is left after all later rules have seen its replacement.

    A hit gives a constant, so what later rules make of it is worked out here, once for each rule.
    """
    texts = [r["replacement"] if r["replacement"] is not None else r["pattern"] for r in rewrites]
    rules = spark.createDataFrame([(i, CI + r["pattern"], text) for i, (r, text) in enumerate(zip(rewrites, texts))],
                                  "at int, pattern string, text string")
    later = rules.select(F.col("at").alias("next"), F.col("pattern").alias("next_pattern"))
    hits = rules.join(F.broadcast(later), (F.col("next") > F.col("at")) & F.regexp_like("text", F.col("next_pattern")))
    follow = {row["at"]: row["next"] for row in hits.groupBy("at").agg(F.min("next").alias("next")).collect()}
    for i in reversed(range(len(texts))):
        if i in follow:
            texts[i] = texts[follow[i]]
    return [(CI + r["pattern"], text) for r, text in zip(rewrites, texts)]


def _replace_each(text: Column, rules: list[tuple[str, str]]) -> Column:
    """Replace the matches of every pattern, one rule after the other.

    As literals the patterns are compiled once. Very long lists would nest too deeply, so they are folded over an array.
    """
    if len(rules) <= NESTED_RULES:
        return reduce(lambda done, rule: F.regexp_replace(done, F.lit(rule[0]), F.lit(rule[1])), rules, text)
    pairs = F.array(*(F.struct(F.lit(pattern).alias("p"), F.lit(new).alias("r")) for pattern, new in rules))
    return F.aggregate(pairs, text, lambda done, rule: F.regexp_replace(done, rule["p"], rule["r"]))


def clean_expression(spark, rules: DataFrame, text: Column) -> Column:
    """Clean a bank description with the ordered rule lists.

    1. rewrite: a case-insensitive regex hit replaces the whole text (null
       replacement: the pattern itself); later rules see the result;
    2. remove: delete each literal, case-insensitively, in order;
    3. spacing; 4. title case; 5. acronym: whole-word matches become the
       pattern upper-cased.
    """
    jre = spark._jvm.java.util.regex
    rewrites = _validated_rules(spark, rules, "rewrite", True)
    removes = _validated_rules(spark, rules, "remove", False)
    acronyms = _validated_rules(spark, rules, "acronym", True)
    given = F.coalesce(text, F.lit(""))
    if rewrites:
        first, *others = [(F.regexp_like(given, F.lit(pattern)), F.lit(new)) for pattern, new in _settled(spark, rewrites)]
        given = reduce(lambda chain, rule: chain.when(*rule), others, F.when(*first)).otherwise(given)
    kept = _replace_each(given, [(CI + jre.Pattern.quote(r["pattern"]), "") for r in removes])
    return _replace_each(title_case(normalise_spacing(kept)), [
        (CI + r"\b(?:" + r["pattern"] + r")\b", jre.Matcher.quoteReplacement(r["pattern"].upper())) for r in acronyms])


def clean_descriptions(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """One cleaned description per entry row.

    Rows are cleaned where they are: most bank texts occur once, so a table of distinct
    texts would be about as large as the entries and is not worth sending around.
    """
    return entries.select("row_id", clean_expression(entries.sparkSession, rules, F.col("bank_description")).alias("description"))


def validate_batches(entries: DataFrame) -> DataFrame:
    """Per group with dated rows and per required cell: rows missing it, and whether the batch passes."""
    dated = entries.where(F.col("date").isNotNull())
    counts = dated.groupBy("group_id").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED_CELLS])
    total = sum((F.col(c) for c in REQUIRED_CELLS), F.lit(0))
    long = counts.select(
        "group_id", (total == 0).alias("batch_ok"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                            for c in REQUIRED_CELLS])).alias("c"))
    return long.select("group_id", "c.column_name", F.col("c.null_rows").cast("bigint").alias("null_rows"),
                       "batch_ok")


def group_pairs(members: DataFrame) -> DataFrame:
    """One row per group with slot 0 and slot 1 member ids and first names."""
    def pick(col: str, slot: int) -> Column:
        return F.max(F.when(F.col("slot") == slot, F.col(col)))
    return members.groupBy("group_id").agg(
        pick("user_id", 0).alias("user_0"), pick("user_id", 1).alias("user_1"),
        pick("first_name", 0).alias("name_0"), pick("first_name", 1).alias("name_1"))


def allocate(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Paid and owed shares of both members for every dated entry.

    Payer: slot-0 name, slot-1 name, or 'Both' (slot 0 gets half rounded to
    cents, slot 1 the rest).  Share: 'Split' by the left percentage of
    ``split`` (default 50-50; the right number is ignored) or 'Just <name>'.
    Cent rounding is half-to-even on the binary double, and the second member
    always takes the exact remainder, so no cent is lost.
    """
    pairs = broadcast_if_small(group_pairs(members))
    e = entries.where(F.col("date").isNotNull()).join(pairs, "group_id", "left")
    cost = parse_amount(F.col("cost"))
    e = e.withColumn("cost_v", cost)
    c = F.col("cost_v")
    cd = c.cast("double")
    who = F.col("who_paid")
    share = F.col("share")
    half = round_cents(cd * 0.5).cast(MONEY)
    paid_0 = (F.when(who == F.col("name_0"), c).when(who == F.col("name_1"), F.lit(0).cast(MONEY))
              .when(who == "Both", half))
    paid_1 = (F.when(who == F.col("name_0"), F.lit(0).cast(MONEY)).when(who == F.col("name_1"), c)
              .when(who == "Both", c - half))
    split = F.when(share == "Split", F.coalesce(F.col("split"), F.lit("50-50")))
    left = F.split_part(split, F.lit("-"), F.lit(1)).try_cast("int")
    owed_split_0 = round_cents(cd * (left.cast("double") / 100.0)).cast(MONEY)
    just = F.when(share.startswith("Just "), F.substring(share, 6, 1 << 30))
    owed_0 = (F.when(share == "Split", owed_split_0).when(just == F.col("name_0"), c)
              .when(just == F.col("name_1"), F.lit(0).cast(MONEY)))
    owed_1 = (F.when(share == "Split", c - owed_split_0).when(just == F.col("name_0"), F.lit(0).cast(MONEY))
              .when(just == F.col("name_1"), c))
    status = (
        F.when(c.isNull(), "bad_cost")
        .when(paid_0.isNull(), "unknown_payer")
        .when((share != "Split") & owed_0.isNull() | share.isNull(), "unknown_share")
        .when((share == "Split") & left.isNull(), "bad_split")
        .otherwise("ok")
    )
    e = e.withColumn("status", status)
    ok = F.col("status") == "ok"
    return e.select(
        "*",
        F.when(ok, paid_0.cast(MONEY)).alias("paid_0"), F.when(ok, paid_1.cast(MONEY)).alias("paid_1"),
        F.when(ok, owed_0.cast(MONEY)).alias("owed_0"), F.when(ok, owed_1.cast(MONEY)).alias("owed_1"),
    )


def post_documents(entries: DataFrame, members: DataFrame, categories: DataFrame, shown: tuple[str, ...] = ()) -> DataFrame:
    """Nested expense documents for posting, with an outcome per dated entry row.

    Fields are null in entries that aren't posted, but for the columns of ``entries`` named in ``shown``.
    """
    checks = validate_batches(entries).groupBy("group_id").agg(F.min("batch_ok").alias("batch_ok"))
    a = allocate(entries, members).join(broadcast_if_small(checks), "group_id", "left")
    labels = broadcast_if_small(categories.select(F.col("cat_name_subcat_name").alias("category"),
                                                  F.col("subcat_id").alias("label_subcat_id")))
    a = a.join(labels, "category", "left")
    date_dt = parse_sheet_date(F.col("date"))
    status = (
        F.when(~F.coalesce(F.col("batch_ok"), F.lit(False)), "batch_failed")
        .when(F.col("status") != "ok", F.col("status"))
        .when(date_dt.isNull(), "bad_date")
        .when(F.col("label_subcat_id").isNull(), "unknown_category")
        .otherwise("ok")
    )
    a = a.withColumn("post_status", status)
    ok = F.col("post_status") == "ok"
    details = F.trim(F.concat(F.coalesce(F.col("details"), F.lit("")), F.lit(" "), F.coalesce(F.col("code"), F.lit(""))))
    users = F.array(
        F.struct(F.col("user_0").alias("user_id"), F.col("paid_0").alias("paid_share"), F.col("owed_0").alias("owed_share")),
        F.struct(F.col("user_1").alias("user_id"), F.col("paid_1").alias("paid_share"), F.col("owed_1").alias("owed_share")),
    )
    fields = {
        "date_dt": date_dt, "description": F.col("description"), "details": F.when(details != "", details), "cost": F.col("cost_v"),
        "currency": F.col("currency"), "subcat_id": F.col("label_subcat_id"), "users": users}
    return a.select("row_id", "group_id", *shown, F.col("post_status").alias("status"),
                    *(F.when(ok, value).alias(name) for name, value in fields.items() if name not in shown))
