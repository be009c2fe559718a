"""Column expressions that turn raw names and product codes into join keys.

All of them are built from Spark SQL functions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens.functions._cols import as_col


def norm_text(c: Column | str) -> Column:
    """Join key for country and good names.

    Null becomes the empty string; the text is lower-cased; every run of
    characters outside ``a-z0-9`` (accents included) becomes one blank; outer
    blanks are removed. ``'Côte X'`` and its mis-encoded ``'CÃ´te X'`` both give
    ``'c te x'``, which is what lets those two spellings meet.
    """
    lowered = F.lower(F.coalesce(as_col(c), F.lit("")))
    return F.trim(F.regexp_replace(lowered, r"[^a-z0-9]+", " "))


def code_prefix(c: Column | str) -> Column:
    """Six-digit prefix of a listed product code (never padded).

    Keeps the digits in order and cuts to six, so ``'85'`` stays a two-digit
    prefix, ``'0813'`` keeps its zero, ``'4823.53.7369'`` gives ``'482353'``
    and words such as ``'tbd'`` give ``''``.
    """
    digits = F.regexp_replace(F.coalesce(as_col(c), F.lit("")), r"[^0-9]", "")
    return F.substring(digits, 1, 6)


def flow_code(c: Column | str) -> Column:
    """Six-digit product code of a delivered trade row.

    A code of one to five digits only (outer blanks removed) is a numeric code
    that lost its leading zeros and is left-padded back to six
    (``'71080'`` gives ``'071080'``). Anything else keeps its digits in order,
    cut to six (``'0101.10'`` gives ``'010110'``, ``'TOTAL'`` gives ``''``).
    """
    raw = as_col(c)
    stripped = F.trim(raw)
    return (
        F.when(stripped.rlike(r"^[0-9]{1,5}\z"), F.lpad(stripped, 6, "0"))
        .otherwise(code_prefix(raw))
    )


def has_code(c: Column | str) -> Column:
    """True when :func:`flow_code` of the value is not empty (never null).

    A delivered code yields digits exactly when its text holds one, so rows
    can be kept or set aside on the raw column before any code is built.
    """
    return F.coalesce(as_col(c).rlike("[0-9]"), F.lit(False))


def strip_leading_zeros(c: Column | str) -> Column:
    """Drop leading zeros, the way a code read as a number loses them."""
    return F.regexp_replace(as_col(c), r"^0+", "")


def repaired_encoding(text: str) -> str | None:
    """``text`` as it was before UTF-8 was read as Windows-1252, or ``None`` if it wasn't.

    ``'CÃ´te'`` gives ``'Côte'``. A text that went wrong several times is
    repaired as often. Characters that Windows-1252 lacks stand for their own
    code point, as lenient decoders have it.
    """
    found = None
    while not text.isascii():
        try:
            text = b"".join(_single_byte(c) for c in text).decode("utf-8")
        except ValueError:
            break
        found = text
    return found


def _single_byte(character: str) -> bytes:
    try:
        return character.encode("cp1252")
    except UnicodeEncodeError:
        return character.encode("latin-1")
