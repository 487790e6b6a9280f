"""Text column functions: cell cleaning, literal rewrites, identifiers, folding.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell: space, tab, line feed,
# carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Whole-cell values that field sheets use for "no value" (case-sensitive).
NULL_TOKENS = ("N/A", "NA", "RAS")

# Accented Latin letters and their ASCII look-alikes, used for header
# identifiers: é è ê ë -> e, à â ä -> a, î ï -> i, ô ö -> o, ù û ü -> u, ç -> c,
# and the same for capitals.  Ligatures are handled by LIGATURES.
ACCENTED = "éèêëàâäîïôöùûüçÉÈÊËÀÂÄÎÏÔÖÙÛÜÇ"
UNACCENTED = "eeeeaaaiioouuucEEEEAAAIIOOUUUC"
LIGATURES = (("œ", "oe"), ("Œ", "OE"))

# Wider table for folding free text before comparisons: the letters above plus
# acute, grave, circumflex, diaeresis, tilde and ring forms of a e i o u y n c.
FOLD_ACCENTED = ACCENTED + "áíóúýÿñãõåÁÍÓÚÝŸÑÃÕÅìòÌÒ"
FOLD_UNACCENTED = UNACCENTED + "aiouyynaoaAIOUYYNAOAioIO"


def clean_cell(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Strip white space from both ends; empty or a null token becomes null.

    The comparison with the tokens is exact and case-sensitive, so ``na`` or
    ``Ras`` stay as they are.  Inner white space is unchanged.
    """
    trimmed = F.btrim(c, F.lit(WHITESPACE))
    return F.when(~trimmed.isin("", *tokens), trimmed)


def replace_first(c: Column, pattern: str, replacement: str) -> Column:
    """Replace the first literal occurrence of ``pattern`` (case-sensitive).

    ``regexp_replace`` replaces every match; this finds the first position
    with ``instr`` and splices the replacement in with ``overlay``, which is
    cheaper than a regular expression.  Null stays null.
    """
    pos = F.instr(c, pattern)
    spliced = F.overlay(c, F.lit(replacement), pos, F.lit(len(pattern)))
    return F.when(pos > 0, spliced).otherwise(c)


def replace_first_col(value: Column, pattern: Column, replacement: Column) -> Column:
    """First-occurrence literal replacement where pattern and replacement are columns.

    Works inside higher-order functions, where the rule comes from data.
    """
    pos = F.instr(value, pattern)
    return F.when(
        pos > 0,
        F.concat(
            F.substring(value, F.lit(1), pos - 1),
            replacement,
            F.substring(value, pos + F.length(pattern), F.lit(2147483647)),
        ),
    ).otherwise(value)


def squish_whitespace(c: Column) -> Column:
    """Trim white space at both ends and collapse each inner run to one space."""
    return F.btrim(F.regexp_replace(c, r"\s+", " "), F.lit(" "))


def transliterate_ascii(c: Column) -> Column:
    """Accented Latin letters to ASCII look-alikes; other non-ASCII removed."""
    out = F.translate(c, ACCENTED, UNACCENTED)
    for lig, repl in LIGATURES:
        out = F.replace(out, F.lit(lig), F.lit(repl))
    return F.regexp_replace(out, r"[^\x00-\x7F]", "")


def clean_identifier(c: Column) -> Column:
    """Turn a transliterated label into an identifier, step by step.

    1. each ``(``, ``)`` or space becomes ``_``;
    2. ``__`` becomes ``_`` in one left-to-right pass (so ``___`` gives ``__``);
    3. digits and the characters ``= : / . , ? '`` are deleted;
    4. one trailing ``_`` (the very last character) is deleted;
    5. white space is trimmed and inner runs collapsed.
    """
    out = F.translate(c, "() ", "___")
    out = F.regexp_replace(out, "__", "_")
    out = F.regexp_replace(out, "[0-9=:/.,?']", "")
    out = F.regexp_replace(out, r"_\z", "")
    return squish_whitespace(out)


def header_identifier(c: Column) -> Column:
    """Trim, transliterate, then clean, a raw header cell."""
    return clean_identifier(transliterate_ascii(F.btrim(c, F.lit(WHITESPACE))))


def fold_text(c: Column) -> Column:
    """Lower case, accents removed, white space trimmed and collapsed."""
    out = F.translate(F.lower(c), FOLD_ACCENTED.lower(), FOLD_UNACCENTED.lower())
    for lig, repl in LIGATURES:
        out = F.replace(out, F.lit(lig.lower()), F.lit(repl.lower()))
    return squish_whitespace(out)


def fold_place(c: Column) -> Column:
    """Fold a place spelling for fuzzy matching.

    Lower case, accents removed, a trailing ``_cer`` removed, ``_`` and ``-``
    turned into spaces, then white space trimmed and collapsed.
    """
    out = F.translate(F.lower(c), FOLD_ACCENTED.lower(), FOLD_UNACCENTED.lower())
    for lig, repl in LIGATURES:
        out = F.replace(out, F.lit(lig.lower()), F.lit(repl.lower()))
    out = F.regexp_replace(out, r"_cer\z", "")
    out = F.translate(out, "_-", "  ")
    return squish_whitespace(out)


def html_escape(c: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` for HTML; quotes are left alone."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def parent_code(c: Column, n: int = 2) -> Column:
    """Drop the last ``n`` characters of a hierarchical code (``QM0308`` -> ``QM03``).

    Shorter codes give an empty string; null stays null.
    """
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - n, F.lit(0)))
