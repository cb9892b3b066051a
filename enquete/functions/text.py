"""Text normalisation of typed answers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): space, no-break space,
# ogham space mark, en quad .. hair space (U+2000-U+200A), narrow no-break space,
# medium mathematical space, ideographic space. Tabs and line breaks are not Zs.
UNICODE_SPACE_SEPARATORS = "".join(
    chr(c) for c in (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000)
)

# Unicode White_Space as a regular-expression class (same text for Spark and DuckDB):
# tab, line feed, vertical tab, form feed, carriage return, next line (U+0085) and
# every separator (space separators, line separator, paragraph separator).
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

# Letter blocks whose precomposed letters are folded to their base letter:
# Latin-1 Supplement, Latin Extended-A and -B, Latin Extended Additional, Greek, and
# the angstrom sign.
_FOLDED_BLOCKS = ((0x212B, 0x212C), (0x00C0, 0x0250), (0x0370, 0x0400), (0x1E00, 0x1F00))


def _accent_folding_table() -> tuple[str, str]:
    """Precomposed letters and their base letters, derived from Unicode decomposition."""
    src, dst = [], []
    for lo, hi in _FOLDED_BLOCKS:
        for cp in range(lo, hi):
            ch = chr(cp)
            nfd = unicodedata.normalize("NFD", ch)
            if len(nfd) > 1 and all(unicodedata.combining(m) for m in nfd[1:]):
                src.append(ch)
                dst.append(nfd[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_folding_table()


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Space separators other than the ASCII space.
_OTHER_SPACES = [c for c in UNICODE_SPACE_SEPARATORS if c != " "]


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing Unicode space separators.

    Case, accents, tabs and inner spaces are kept. Most answers carry at most
    ASCII spaces, so the cheap space-only trim runs first; only when its result
    still starts or ends with another space separator (which the space trim
    stops at) does the character-set trim run on the original text. Both paths
    give the same result: if the space-trimmed text neither starts nor ends with
    a separator, every separator run at the ends was made of ASCII spaces.
    """
    c = _col(col)
    spaced = F.trim(c)
    needs_full = F.left(spaced, F.lit(1)).isin(*_OTHER_SPACES) | F.right(spaced, F.lit(1)).isin(*_OTHER_SPACES)
    return F.when(needs_full, F.trim(c, F.lit(UNICODE_SPACE_SEPARATORS))).otherwise(spaced)


def answer_form(col: Column | str) -> Column:
    """Loose comparison form of an answer: accents dropped, lower case, white space folded.

    Decomposed accents (combining marks) are removed and precomposed accented
    letters are mapped to their base letter, the text is lower-cased, every run of
    white space (tabs and Unicode spaces included) becomes one space, and the
    ends are trimmed.
    """
    no_marks = F.regexp_replace(_col(col), r"\p{M}+", "")
    base = F.translate(no_marks, _ACCENTED, _BASE)
    folded = F.regexp_replace(F.lower(base), WHITE_SPACE_CLASS + "+", " ")
    return F.regexp_replace(folded, r"^ | $", "")


def _is_white_space(ch: str) -> bool:
    return ch in "\t\n\x0b\x0c\r\x85" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def python_answer_form(text: str) -> str:
    """The same loose form computed in Python, for constant vocabularies."""
    decomposed = unicodedata.normalize("NFD", text)
    no_marks = "".join(" " if _is_white_space(ch) else ch for ch in decomposed
                       if not unicodedata.combining(ch))
    return " ".join(w for w in no_marks.lower().split(" ") if w)
