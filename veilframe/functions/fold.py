"""ASCII folding of text as a native Spark expression.

Folding takes the canonical decomposition (NFD), drops combining marks, maps
a few letters that have no decomposition, and removes every other non-ASCII
character.  Since NFD works character by character and marks are dropped,
the whole transformation is a per-code-point function.  The module derives
that function from ``unicodedata`` once, and turns it into one ``translate``
(single-letter results), a short chain of ``replace`` (multi-letter results)
and a final ``regexp_replace`` that strips whatever is left outside ASCII.
All three run in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters without a canonical decomposition and their ASCII spelling.
LETTER_SPELLINGS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE",
    "ø": "o", "Ø": "O", "đ": "d", "Đ": "D", "ł": "l", "Ł": "L",
    "ı": "i", "þ": "th", "Þ": "Th", "ð": "d", "Ð": "D",
}

NON_ASCII = "[^\\x00-\\x7F]"


def fold_text(text: str) -> str:
    """Pure-Python fold of one string, used to derive the tables and in tests."""
    out = []
    for ch in unicodedata.normalize("NFD", text):
        if ch < "\x80":
            out.append(ch)
        else:
            out.append(LETTER_SPELLINGS.get(ch, ""))
    return "".join(out)


@functools.lru_cache(maxsize=1)
def folding_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """(from, to) for ``translate`` and the multi-letter replacements.

    Only the Basic Multilingual Plane is scanned: no character outside it
    decomposes canonically into Latin letters.
    """
    src, dst, multi = [], [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp < 0xE000:
            continue
        ch = chr(cp)
        folded = fold_text(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi)


def fold_ascii(col: Column) -> Column:
    """Fold ``col`` to plain ASCII; null stays null, ASCII is kept as is."""
    src, dst, multi = folding_tables()
    out = col
    for ch, rep in multi:
        out = F.replace(out, F.lit(ch), F.lit(rep))
    out = F.translate(out, src, dst)
    return F.regexp_replace(out, NON_ASCII, "")
