"""Porter (1980) suffix-stripping stemmer for lower-case a-z words.

Written from the published description of the algorithm (M.F. Porter, "An
algorithm for suffix stripping", Program 14(3), 1980): five steps of suffix
rules, each rule guarded by a condition on the *measure* m of the remaining
stem ([C](VC){m}[V]).  Within a step only the rule with the longest matching
suffix is considered.  Used per distinct token inside a Pandas UDF.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

VOWELS = frozenset("aeiou")

# Step 2 and 3 rules, (suffix, replacement), applied when m(stem) > 0.
STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""), ("ness", ""),
)
# Step 4 suffixes, removed when m(stem) > 1 ('ion' also needs the stem to end in s or t).
STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
    "ism", "ate", "iti", "ous", "ive", "ize",
)


def _is_consonant(w: str, i: int) -> bool:
    c = w[i]
    if c in VOWELS:
        return False
    if c == "y":
        return i == 0 or not _is_consonant(w, i - 1)
    return True


def measure(stem: str) -> int:
    """m in [C](VC){m}[V]."""
    m, prev_vowel = 0, False
    for i in range(len(stem)):
        cons = _is_consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _is_consonant(w, len(w) - 1)


def _cvc(w: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    return (len(w) >= 3 and _is_consonant(w, len(w) - 3) and not _is_consonant(w, len(w) - 2)
            and _is_consonant(w, len(w) - 1) and w[-1] not in "wxy")


def _longest(word: str, suffixes):
    best = None
    for s in suffixes:
        key = s[0] if isinstance(s, tuple) else s
        if word.endswith(key) and (best is None or len(key) > len(best[0] if isinstance(best, tuple) else best)):
            best = s
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if measure(w[:-3]) > 0 else w
    for suf in ("ed", "ing"):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if measure(stem) == 1 and _cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_step(w: str, rules) -> str:
    rule = _longest(w, rules)
    if rule is None:
        return w
    suf, rep = rule
    stem = w[: -len(suf)]
    return stem + rep if measure(stem) > 0 else w


def _step4(w: str) -> str:
    suf = _longest(w, STEP4)
    if suf is None:
        return w
    stem = w[: -len(suf)]
    if measure(stem) <= 1:
        return w
    if suf == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Stem one lower-case a-z word."""
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_step(w, STEP2)
    w = _replace_step(w, STEP3)
    w = _step4(w)
    return _step5(w)


_CACHE: dict[str, str] = {}
_CACHE_LIMIT = 500_000


def _stem_token(tok: str) -> str:
    """Stem a token made only of a-z; any other token is returned unchanged."""
    out = _CACHE.get(tok)
    if out is None:
        out = stem(tok) if tok.isascii() and tok.isalpha() and tok.islower() else tok
        if len(_CACHE) < _CACHE_LIMIT:
            _CACHE[tok] = out
    return out


def stem_token_lists(tokens: pd.Series) -> pd.Series:
    """Pandas UDF body: stem every token of every token list, memoising distinct tokens per worker."""
    return tokens.map(lambda ts: None if ts is None else [_stem_token(t) for t in ts])


# Ship this module's code with the UDF, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
