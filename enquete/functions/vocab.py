"""Answer vocabularies and the five answer scales.

The dashboards use several scales over the same answer texts, and each metric
must use its own:

* wide score (axis scores, overall score, breakdowns): 100 / 0 / null;
* narrow score (rankings): 100 / 0 / null over a shorter list;
* three-point score (distribution, histogram): 100.0 / 50.0 / 0.0 / null;
* answer class (composition): positive / neutral / negative / null;
* audit level (vocabulary audit): 5..1 by case-insensitive containment on the
  raw text.

All scales except the audit level compare the answer after
:func:`enquete.functions.text.strip_spaces` by exact code points, so case,
accents and inner spaces matter and a decomposed "Não" matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enquete.functions.text import strip_spaces

# Answers scoring 100 on the wide scale (also the positive class of the composition).
WIDE_POSITIVE = ("Concordo", "Sim", "Concordo Totalmente", "Satisfatório", "Ótimo", "Bom")
# Answers scoring 0 on the wide scale (also the negative class of the composition).
WIDE_NEGATIVE = ("Discordo", "Não", "Discordo Totalmente", "Ruim", "Péssimo")
# Neutral class of the composition.
NEUTRAL = ("Desconheço", "Indiferente", "Neutro")
# Narrow scale of the rankings: 100 and 0.
NARROW_POSITIVE = ("Concordo", "Sim")
NARROW_NEGATIVE = ("Discordo", "Não")
# Middle value (50.0) of the three-point scale; its ends are the narrow lists.
THREE_POINT_NEUTRAL = ("Desconheço", "Neutro")

# Every answer some scale recognises.
KNOWN_ANSWERS = WIDE_POSITIVE + WIDE_NEGATIVE + NEUTRAL

# Audit scale: case-insensitive substrings tested on the raw answer, first rule wins.
AUDIT_STRONG_AGREE = "concordo totalmente"
AUDIT_AGREE = "concordo"
AUDIT_NEUTRAL = "neutro"
AUDIT_DISAGREE = "discordo"
AUDIT_STRONG_DISAGREE = "discordo totalmente"
AUDIT_QUALIFIER = "totalmente"
AUDIT_NOT_CAPTURED = "⚠️ NÃO CAPTURADO (NULL)"


def _trimmed(col: Column | str, trimmed: bool) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c if trimmed else strip_spaces(c)


def wide_score(col: Column | str = "resposta", trimmed: bool = False) -> Column:
    """100 for a wide-positive answer, 0 for a wide-negative one, else null (int)."""
    t = _trimmed(col, trimmed)
    return (F.when(t.isin(*WIDE_POSITIVE), F.lit(100))
            .when(t.isin(*WIDE_NEGATIVE), F.lit(0))
            .cast("int"))


def narrow_score(col: Column | str = "resposta", trimmed: bool = False) -> Column:
    """100 for Concordo / Sim, 0 for Discordo / Não, else null (int)."""
    t = _trimmed(col, trimmed)
    return (F.when(t.isin(*NARROW_POSITIVE), F.lit(100))
            .when(t.isin(*NARROW_NEGATIVE), F.lit(0))
            .cast("int"))


def three_point_score(col: Column | str = "resposta", trimmed: bool = False) -> Column:
    """100.0 / 50.0 / 0.0 on the three-point scale, else null (double)."""
    t = _trimmed(col, trimmed)
    return (F.when(t.isin(*NARROW_POSITIVE), F.lit(100.0))
            .when(t.isin(*THREE_POINT_NEUTRAL), F.lit(50.0))
            .when(t.isin(*NARROW_NEGATIVE), F.lit(0.0))
            .cast("double"))


def answer_class(col: Column | str = "resposta", trimmed: bool = False) -> Column:
    """'positivo', 'neutro' or 'negativo' for the composition, else null."""
    t = _trimmed(col, trimmed)
    return (F.when(t.isin(*WIDE_POSITIVE), F.lit("positivo"))
            .when(t.isin(*NEUTRAL), F.lit("neutro"))
            .when(t.isin(*WIDE_NEGATIVE), F.lit("negativo")))


def audit_level(col: Column | str = "resposta") -> Column:
    """Audit scale level 5..1 of the raw (untrimmed) answer, else null (int)."""
    low = F.lower(F.col(col) if isinstance(col, str) else col)
    qualified = low.contains(AUDIT_QUALIFIER)
    return (F.when(low.contains(AUDIT_STRONG_AGREE), F.lit(5))
            .when(low.contains(AUDIT_AGREE) & ~qualified, F.lit(4))
            .when(low.contains(AUDIT_NEUTRAL), F.lit(3))
            .when(low.contains(AUDIT_DISAGREE) & ~qualified, F.lit(2))
            .when(low.contains(AUDIT_STRONG_DISAGREE), F.lit(1))
            .cast("int"))


def audit_status(col: Column | str = "resposta") -> Column:
    """Audit status text: 'Capturado (n)' for a level, else the not-captured marker."""
    level = audit_level(col)
    return F.when(level.isNotNull(),
                  F.concat(F.lit("Capturado ("), level.cast("string"), F.lit(")"))
                  ).otherwise(F.lit(AUDIT_NOT_CAPTURED))
