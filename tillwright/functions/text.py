"""ASCII folding of catalog and member text, done with JVM-side string functions.

Registers print and match plain ASCII. Accented Latin letters map to their
base letters in both cases, typographic quotes and primes to plain quotes,
and a few ligatures and symbols to short spellings. Any other non-ASCII
character becomes ``?``. ASCII text, case and white space are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One-to-one folds: each accented letter (lower case, then upper case) and its base letter.
_SINGLE_FOLDS = {
    "a": "áâåäāà",
    "c": "çćč",
    "d": "ď",
    "e": "éêëèě",
    "i": "íîï",
    "n": "ñň",
    "o": "óôøöō",
    "r": "ř",
    "s": "š",
    "t": "ť",
    "u": "úûüùů",
    "y": "ý",
    "z": "ž",
}
# Punctuation and digit folds: typographic quotes and primes, subscript two.
_PUNCT_FOLDS = {"'": "‘’′", '"': "“”″", "2": "₂"}
# Folds to more than one character.
_MULTI_FOLDS = (("ß", "ss"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"), ("½", "1/2"))


def _translate_tables() -> tuple[str, str]:
    src, dst = [], []
    for base, accented in _SINGLE_FOLDS.items():
        for ch in accented:
            src.append(ch)
            dst.append(base)
            up = ch.upper()
            if up != ch and len(up) == 1:
                src.append(up)
                dst.append(base.upper())
    for base, chars in _PUNCT_FOLDS.items():
        for ch in chars:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FROM, _TO = _translate_tables()


def fold_ascii(col: Column) -> Column:
    """Fold a string column to ASCII; null stays null."""
    out = F.translate(col, _FROM, _TO)
    for ch, rep in _MULTI_FOLDS:
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return F.regexp_replace(out, r"[^\x00-\x7F]", "?")
