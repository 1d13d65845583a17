"""Text expressions for description cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive, Unicode-aware matching (Java flags: i = ignore case, U = Unicode classes and case).
CI = "(?iU)"


def normalise_spacing(text: Column) -> Column:
    """'/' becomes a space, runs of Unicode whitespace become one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.translate(text, "/", " "), r"(?U)\s+", " "))


def title_case(text: Column) -> Column:
    """Lower-case, then upper-case the first letter of every maximal run of letters, then "'S" -> "'s".

    Unlike ``initcap`` a new word starts after any non-letter, so ``7eleven``
    becomes ``7Eleven`` and ``a&w`` becomes ``A&W``.
    """
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cap = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
        .otherwise(r),
    )
    return F.replace(F.array_join(cap, ""), F.lit("'S"), F.lit("'s"))
