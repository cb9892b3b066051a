"""Column expressions: answer text normalisation, answer scales and bands."""

from enquete.functions.text import answer_form, strip_spaces
from enquete.functions.vocab import (
    KNOWN_ANSWERS,
    NARROW_NEGATIVE,
    NARROW_POSITIVE,
    NEUTRAL,
    THREE_POINT_NEUTRAL,
    WIDE_NEGATIVE,
    WIDE_POSITIVE,
    answer_class,
    audit_level,
    audit_status,
    narrow_score,
    three_point_score,
    wide_score,
)
from enquete.functions.bands import (
    bin_color,
    histogram_bin,
    priority_band,
    round_half_even,
    share_percent,
    status_color,
)

__all__ = [
    "KNOWN_ANSWERS", "NARROW_NEGATIVE", "NARROW_POSITIVE", "NEUTRAL",
    "THREE_POINT_NEUTRAL", "WIDE_NEGATIVE", "WIDE_POSITIVE", "answer_class",
    "answer_form", "audit_level", "audit_status", "bin_color", "histogram_bin",
    "narrow_score", "priority_band", "round_half_even", "share_percent",
    "status_color", "strip_spaces", "three_point_score", "wide_score",
]
