"""Text tidying: Unicode-aware trimming, title-casing and location join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace at the ends of a value: tab to carriage return, the
# information separators U+001C-U+001F, NEL (U+0085) and every Unicode space separator
# (no-break space, thin space, ideographic space, ...).
_SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                            0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove all kinds of Unicode whitespace from both ends of a string."""
    return F.btrim(_col(c), F.lit(_SPACES))


# Marker put after every non-letter but the space so that ``initcap`` starts a word
# there; a private-use character followed by a space, removed again afterwards.
_WORD_MARK = "\ue000 "


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower-case the rest.

    ``Fisher's row`` becomes ``Fisher'S Row``.  Spark's ``initcap`` only starts
    words after spaces, so a marker ending in a space is inserted after every
    other non-letter, ``initcap`` is applied and the markers are removed.  All three
    steps are code-generated string expressions.
    """
    marked = F.regexp_replace(_col(c), r"[^\p{L} ]", "$0" + _WORD_MARK)
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))


def tidy_text(c: Column | str) -> Column:
    """Strip Unicode whitespace at both ends, then title-case."""
    return title_case(strip_unicode(c))


def location_key(c: Column | str) -> Column:
    """Join key of a shop location: text before the first comma, trimmed and lower-cased.

    ``Fisher'S Row``, `` FISHER'S ROW`` and ``Fisher's Row, New York, United States``
    all give ``fisher's row``.
    """
    return F.lower(strip_unicode(F.substring_index(_col(c), ",", 1)))
