"""Column expressions for review text: cleaning and splitting into words.

All of them are native Spark expressions, evaluated inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, deleted by cleaning.
_PUNCTUATION = r"[!-/:-@\[-`{-~]+"

# A maximal run of letters or digits: runs of four or more are kept, shorter
# runs are deleted. Java regex, as Spark evaluates it.
_SHORT_WORD = r"([\p{L}\p{N}]{4,})|[\p{L}\p{N}]{1,3}"
# White space stripped from both ends of a cleaned text: tab to carriage
# return, U+001C to U+001F, U+0085 and the Unicode separators.
_EDGE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c) -> Column:
    """Delete the ASCII punctuation characters, so ``don't`` becomes ``dont``."""
    return F.regexp_replace(_col(c), _PUNCTUATION, "")


def drop_short_words(c, min_len: int = 4) -> Column:
    """Delete every maximal run of fewer than ``min_len`` letters or digits."""
    if min_len == 4:
        pattern = _SHORT_WORD
    else:
        pattern = rf"([\p{{L}}\p{{N}}]{{{min_len},}})|[\p{{L}}\p{{N}}]{{1,{min_len - 1}}}"
    return F.regexp_replace(_col(c), pattern, "$1")


def squeeze_spaces(c) -> Column:
    """Collapse runs of spaces to one, then strip white space at both ends.

    Inner newlines and tabs stay; only the space character is squeezed.
    """
    return F.btrim(F.regexp_replace(_col(c), "  +", " "), F.lit(_EDGE_SPACE))


def clean_text(c) -> Column:
    """Prepared form of a review text.

    Deletes ASCII punctuation, lower-cases, deletes runs of one to three
    letters or digits, squeezes spaces and strips the ends, in that order.
    NULL stays NULL.
    """
    return squeeze_spaces(drop_short_words(F.lower(strip_punctuation(c))))


def split_words(c, keep_empty: bool = False) -> Column:
    """Array of the pieces of a text split on the space character.

    With ``keep_empty`` every piece counts, the empty string included
    (an empty text is one empty word); otherwise empty pieces are removed.
    A NULL text gives NULL, which explodes to no rows.
    """
    pieces = F.split(_col(c), " ", -1)
    if keep_empty:
        return pieces
    return F.filter(pieces, lambda w: w != F.lit(""))


def map_top_entries(c, k: int = 5) -> Column:
    """The ``k`` entries of a ``word -> count`` map with the highest counts.

    Returns ``struct(keys, values)``: parallel arrays, count descending,
    ties to the larger key.
    """
    entries = F.map_entries(_col(c))
    ranked = F.slice(
        F.array_sort(
            entries,
            lambda a, b: F.when(a["value"] != b["value"], F.when(a["value"] > b["value"], -1).otherwise(1))
            .when(a["key"] > b["key"], -1)
            .when(a["key"] < b["key"], 1)
            .otherwise(0),
        ),
        1,
        k,
    )
    return F.struct(
        F.transform(ranked, lambda e: e["key"]).alias("keys"),
        F.transform(ranked, lambda e: e["value"]).alias("values"),
    )


def composite_key(*cols, sep: str = "~") -> Column:
    """Fields packed into one string, joined by the character ``sep``.

    ``%``, ``sep`` and NULL inside fields are written as ``%25``, ``%S`` and ``%N``, so
    :func:`split_composite_key` gives every field back.
    """

    def field(c) -> Column:
        text = F.replace(F.replace(_col(c).cast("string"), F.lit("%"), F.lit("%25")), F.lit(sep), F.lit("%S"))
        return F.coalesce(text, F.lit("%N"))

    return F.concat_ws(sep, *[field(c) for c in cols])


def split_composite_key(c, index: int, sep: str = "~") -> Column:
    """Field ``index`` (1-based) of a packed key."""
    part = F.split_part(_col(c), F.lit(sep), F.lit(index))
    text = F.replace(F.replace(part, F.lit("%S"), F.lit(sep)), F.lit("%25"), F.lit("%"))
    return F.when(part != "%N", text)
