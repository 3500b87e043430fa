"""Column expressions for text cleaning and classification.

Everything here returns a ``Column``. All but ``nfc`` are Spark built-ins, so
they run inside whole-stage code generation on the executors; ``nfc`` is a
vectorised pandas UDF because Spark has no Unicode normaliser.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A well-formed owner email: local part of word characters, dots, plus and
# hyphen (not ending in plus), an '@', one or more dotted word labels and a top
# level of two or more word characters. Java's \w is ASCII-only by default and
# \z anchors at the very end, so a trailing line break never passes.
EMAIL_PATTERN = r"^[\w.+-]*[\w.-]@(\w+\.)+\w{2,}\z"

# Characters stripped by the fold's trim step: every code point up to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
_NON_ASCII = r"[^\x00-\x7F]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quote_pair(c: str | Column) -> Column:
    """Remove one enclosing pair of double quotes from a value of length >= 2."""
    c = _col(c)
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def is_email(c: str | Column) -> Column:
    """True when the whole value is a well-formed email (null stays null)."""
    return _col(c).rlike(EMAIL_PATTERN)


def type_suffix(c: str | Column) -> Column:
    """Last '_' token of a physical name after dropping trailing '_'.

    'register_date' -> 'date', 'a_b__' -> 'b', 'abc' -> 'abc', '___' -> '',
    null -> null. Case, spaces and accents are kept.
    """
    return F.substring_index(F.rtrim(_col(c), F.lit("_")), "_", -1)


@lru_cache(maxsize=1)
def ascii_fold_table() -> tuple[str, str]:
    """Translation table from every non-ASCII code point whose canonical
    decomposition (NFD) contains ASCII to that ASCII character.

    The table is derived from the Unicode database rather than listed: every
    such decomposition is one ASCII base plus combining marks, so one
    character maps to one character.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ascii_part = "".join(
            ch for ch in unicodedata.normalize("NFD", chr(cp)) if ord(ch) < 0x80
        )
        if ascii_part:
            if len(ascii_part) != 1:
                raise ValueError(f"U+{cp:04X} folds to more than one character")
            src.append(chr(cp))
            dst.append(ascii_part)
    return "".join(src), "".join(dst)


def fold_ascii(c: str | Column) -> Column:
    """Trim code points up to U+0020 at both ends, decompose (NFD) and drop
    everything above U+007F. Case is kept; null stays null.

    Equivalent to NFD followed by deleting non-ASCII because combining marks
    are never ASCII, so per-character decomposition gives the same ASCII.
    """
    src, dst = ascii_fold_table()
    trimmed = F.regexp_replace(_col(c), _EDGE_CONTROL, "")
    return F.regexp_replace(F.translate(trimmed, src, dst), _NON_ASCII, "")


def fold_ascii_text(value: str | None) -> str | None:
    """The same fold for a Python string, used for literal search terms."""
    if value is None:
        return None
    import re

    value = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", value)
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if ord(ch) < 0x80)


TERM_PATTERN = r"[\p{L}\p{Nd}]+"


@F.pandas_udf(T.StringType())
def _nfc(values):
    return values.map(
        lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v
    )


def nfc(c: str | Column) -> Column:
    """Unicode NFC normal form.

    Spark has no built-in normaliser, so this is a vectorised (Arrow) pandas
    UDF around the standard library; it is the only Python step in the
    text functions.
    """
    return _nfc(_col(c))


def text_terms(c: str | Column) -> Column:
    """Terms of a text: NFC form, lowercased, maximal runs of Unicode letters
    and decimal digits, in order. Null gives null."""
    return F.regexp_extract_all(F.lower(nfc(c)), F.lit(TERM_PATTERN), 0)
