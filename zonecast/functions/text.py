"""Place-name normalisation into URL-safe city slugs.

A slug is built in four stages, each a native Spark expression so the work
stays inside whole-stage code generation (no Python UDF):

1. ``ascii_fold``: Unicode NFD decomposition, then every non-ASCII character
   is removed.  Spark has no normalisation function, so the decomposition is
   expressed as a ``translate`` table generated once from ``unicodedata``: a
   character is mapped to the single ASCII character its NFD form contains
   (``ã`` -> ``a``); characters whose NFD form has no ASCII character are
   removed by the following regex (``ß``, ``ø``, ``ª``, non-Latin scripts).
2. ``hyphenate``: each ASCII whitespace character (tab to carriage return,
   U+001C to U+001F and space) becomes one ``-``; nothing is trimmed or
   collapsed.
3. ``keep_slug_chars``: everything but ``A-Z a-z 0-9 -`` is dropped.
4. ``lower``.

The result may be empty and different names may share one slug.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a slug treats as whitespace once the text is ASCII: tab, line
# feed, vertical tab, form feed, carriage return, the four information
# separators U+001C..U+001F, and space.
WHITESPACE_CLASS = "[\\x09-\\x0D\\x1C-\\x20]"
NON_ASCII_CLASS = "[^\\x00-\\x7F]"
NON_SLUG_CLASS = "[^A-Za-z0-9-]"


@functools.lru_cache(maxsize=1)
def nfd_ascii_table() -> tuple[str, str]:
    """Return (source, target) strings for ``translate``.

    Built by rule from the Unicode database: every non-ASCII code point whose
    canonical decomposition keeps exactly one ASCII character is mapped to
    that character.
    """
    source: list[str] = []
    target: list[str] = []
    for code_point in range(0x80, 0x110000):
        char = chr(code_point)
        kept = "".join(c for c in unicodedata.normalize("NFD", char) if ord(c) < 0x80)
        if len(kept) == 1:
            source.append(char)
            target.append(kept)
        elif len(kept) > 1:
            raise ValueError(f"U+{code_point:04X} decomposes to several ASCII characters")
    return "".join(source), "".join(target)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_fold(c: Column | str) -> Column:
    """NFD-decompose and drop every non-ASCII character."""
    source, target = nfd_ascii_table()
    return F.regexp_replace(F.translate(_col(c), source, target), NON_ASCII_CLASS, "")


def hyphenate(c: Column | str) -> Column:
    """Replace each whitespace character by one hyphen, without trimming."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS, "-")


def keep_slug_chars(c: Column | str) -> Column:
    """Keep ASCII letters, digits and hyphens only."""
    return F.regexp_replace(_col(c), NON_SLUG_CLASS, "")


def slugify(c: Column | str) -> Column:
    """Full slug of a place name: fold, hyphenate, filter, lower-case."""
    return F.lower(keep_slug_chars(hyphenate(ascii_fold(c))))


def slug_stages(c: Column | str) -> list[Column]:
    """The four stages as named columns: folded, hyphenated, kept, slug."""
    folded = ascii_fold(c)
    hyphenated = hyphenate(folded)
    kept = keep_slug_chars(hyphenated)
    return [
        folded.alias("folded"),
        hyphenated.alias("hyphenated"),
        kept.alias("kept"),
        F.lower(kept).alias("slug"),
    ]

