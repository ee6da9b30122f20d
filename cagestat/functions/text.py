"""Text expressions: name folding and the fuzzy token-set score.

Everything here builds native ``Column`` expressions, so the work stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters that carry no Unicode decomposition but have a customary ASCII
#: spelling (Latin scripts only).
SPECIAL_FOLDS = {
    "ł": "l", "Ł": "L", "ø": "o", "Ø": "O", "ß": "ss", "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE", "đ": "d", "Đ": "D", "ı": "i", "ð": "d", "Ð": "D",
    "þ": "th", "Þ": "Th", "ħ": "h", "Ħ": "H", "ŀ": "l", "Ŀ": "L", "ŧ": "t",
    "Ŧ": "T", "ſ": "s", "Ĳ": "IJ", "ĳ": "ij", "ŉ": "'n", "ƍ": "d", "ƛ": "l", "Ʉ": "U",
}

#: Letters that Unicode names by a word, and their customary spelling.
LETTER_NAMES = {
    "SCHWA": "e", "REVERSED E": "e", "OPEN E": "e", "TURNED E": "e", "OPEN O": "o", "ENG": "n", "KRA": "q", "SHARP S": "ss",
    "LONG S": "s", "ESH": "s", "EZH": "zh", "EZH REVERSED": "zh", "YOGH": "y", "WYNN": "w", "HWAIR": "hv", "GAMMA": "g",
    "IOTA": "i", "UPSILON": "u", "TURNED M": "m", "AFRICAN D": "d", "TURNED V": "v", "DOTLESS J": "j", "OU": "ou",
    "GLOTTAL STOP": "'", "REVERSED ESH LOOP": "s", "YR": "r", "TONE TWO": "2", "TONE FIVE": "5", "TONE SIX": "6",
    "DELTA": "d", "MIDDLE-WELSH LL": "ll", "MIDDLE-WELSH V": "v", "Y WITH LOOP": "y", "ETH": "d",
    "TWO": "2", "INVERTED GLOTTAL STOP": "'", "DENTAL CLICK": "!", "LATERAL CLICK": "!", "ALVEOLAR CLICK": "!", "RETROFLEX CLICK": "!",
}

#: Unicode blocks holding precomposed Latin letters (Latin-1 Supplement,
#: Latin Extended-A and -B, Latin Extended Additional).
_LATIN_BLOCKS = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]


def _named_fold(ch: str) -> str | None:
    """ASCII spelling by the letter's Unicode name, for those that don't decompose."""
    m = re.fullmatch(r"LATIN (?:(CAPITAL|SMALL) )?LETTER (.+?)(?: WITH .+| DIGRAPH)?", unicodedata.name(ch, ""))
    if not m:
        return None
    last = m[2].split()[-1]
    plain = LETTER_NAMES.get(m[2]) or (last.lower() if len(last) <= 2 and last.isascii() else None)
    return plain.capitalize() if plain and m[1] == "CAPITAL" else plain


for _cp in (cp for lo, hi in _LATIN_BLOCKS for cp in range(lo, hi)):
    _base = "".join(c for c in unicodedata.normalize("NFD", chr(_cp)) if not unicodedata.combining(c))
    if len(_base) == 1 and not _base.isascii() and (_fold := SPECIAL_FOLDS.get(_base) or _named_fold(_base)):
        SPECIAL_FOLDS[chr(_cp)] = _fold


def _single_letter_folds() -> tuple[str, str]:
    """``translate`` tables built by rule: a precomposed Latin letter maps to
    the ASCII base letter of its canonical decomposition."""
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch)
                           if not unicodedata.combining(c))
            if base != ch and len(base) == 1 and base.isascii():
                src.append(ch)
                dst.append(base)
    for ch, rep in SPECIAL_FOLDS.items():
        if len(rep) == 1:
            src.append(ch)
            dst.append(rep)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _single_letter_folds()


def fold_latin(c: Column) -> Column:
    """Transliterate Latin-script letters to ASCII, keeping case, spaces and punctuation.

    Combining marks of already decomposed text are removed, precomposed
    letters map to their base letter, and a few letters become two.
    Folding is idempotent and leaves ASCII text unchanged.
    """
    out = F.regexp_replace(c, r"\p{M}+", "")
    out = F.translate(out, _FOLD_FROM, _FOLD_TO)
    for ch, rep in SPECIAL_FOLDS.items():
        if len(rep) > 1:
            out = F.replace(out, F.lit(ch), F.lit(rep))
    return out


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, NULL parts skipped."""
    return F.concat_ws(" ", first, last)


def fuzzy_process(c: Column) -> Column:
    """Prepare text for fuzzy matching: drop code points 128-255, turn other
    non-word characters into spaces, lower-case and trim."""
    no_latin1 = F.regexp_replace(F.coalesce(c, F.lit("")), "[\u0080-ÿ]", "")
    words = F.regexp_replace(no_latin1, r"(?U)\W", " ")
    return F.trim(F.lower(words))


def _tokens(processed: Column) -> Column:
    return F.array_sort(F.array_distinct(
        F.filter(F.split(processed, " +"), lambda t: t != F.lit(""))))


def token_set(text: Column) -> Column:
    """The sorted distinct tokens of a text after fuzzy processing.

    Compute it once per row before a join, then score pairs with
    ``token_set_score_of``.
    """
    return _tokens(fuzzy_process(text))


def _lcs_length(a: Column, b: Column) -> Column:
    """Longest common subsequence length of ``a`` and ``b`` from ``levenshtein``.

    ``b`` is spread out with ``length(a)`` filler characters before, between
    and after its characters, giving ``p``; an edit script from ``a`` to
    ``p`` then never gains from substituting a character of ``b``, and
    ``lcs = length(p) - levenshtein(a, p)``.  The filler ``#`` cannot occur
    in processed text (it is a non-word character).  Cost grows as
    ``len(a)^2 * len(b)``, so it is meant for short texts such as names and
    places, applied after blocking.
    """
    fill = F.repeat(F.lit("#"), F.length(a))
    spread = F.concat(fill, F.regexp_replace(b, "(.)", F.concat(F.lit("$1"), fill)))
    return F.length(b) + (F.length(b) + 1) * F.length(a) - F.levenshtein(a, spread)


def _ratio(a: Column, b: Column, lcs: Column) -> Column:
    total = F.length(a) + F.length(b)
    return F.when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0)).otherwise(
        F.bround(F.lit(200.0) * lcs / total, 0).cast("int"))


def token_set_score(left: Column, right: Column) -> Column:
    """Token-set similarity of two texts, 0..100.

    Both sides are processed (``fuzzy_process``) and split into token sets.
    ``i`` is the sorted intersection, ``a`` and ``b`` are ``i`` followed by
    each side's sorted remainder (space-joined).  The score is the best of
    ``r(i, a)``, ``r(i, b)`` and ``r(a, b)`` with
    ``r = round_half_even(200 * lcs / (len + len))``; an empty side scores 0.
    Since ``i`` is a prefix of ``a`` and ``b``, ``lcs(i, a) = len(i)``.
    """
    return token_set_score_of(token_set(left), token_set(right))


def token_set_score_of(ta: Column, tb: Column) -> Column:
    """``token_set_score`` of two precomputed token sets (see ``token_set``).

    The joined texts are elements of an array, so each is built once however
    often the score uses it.
    """
    def joined(inter: Column) -> Column:
        a, b = (F.trim(F.concat_ws(" ", inter, F.array_join(F.array_except(x, y), " "))) for x, y in ((ta, tb), (tb, ta)))
        return F.struct(inter.alias("i"), a.alias("a"), b.alias("b"))

    def best(t: Column) -> Column:
        i, a, b = t["i"], t["a"], t["b"]
        return F.greatest(_ratio(i, a, F.length(i)), _ratio(i, b, F.length(i)), _ratio(a, b, _lcs_length(a, b)))

    shared = F.array(F.array_join(F.array_intersect(ta, tb), " "))
    score = F.transform(F.transform(shared, joined), best)[0]
    return F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0)).when(ta == tb, F.lit(100)).otherwise(score)
