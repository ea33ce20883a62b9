"""Unicode-aware whitespace handling, since Spark's ``trim`` only removes ASCII spaces."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
)

# Unicode whitespace, as a regex character class and as a string of characters.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WHITESPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARACTERS))


def squeeze(text: Column | str) -> Column:
    """Strip the text and collapse each run of whitespace into a single space."""
    return regexp_replace(
        strip(text), f"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<! ))", " "
    )


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def strip_accents(text: Column | str) -> Column:
    """Replace each accented Latin letter with its base letter."""
    accented = "".join(map(chr, range(ord("À"), ord("ž") + 1)))
    unaccented = "".join(unicodedata.normalize("NFD", letter)[0] for letter in accented)
    return translate(text, accented, unaccented)


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def clip(text: Column | str, length: int) -> Column:
    """Truncate the text to ``length`` code points to fit a stored column."""
    return substring(text, 1, length)
