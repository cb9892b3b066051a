"""Declared table contracts, the star-schema loader and the upload landing reader."""

from enquete.sources.contracts import (
    ANSWER_COLUMNS,
    LANDING_SCHEMA,
    REQUIRED_SHEETS,
    STAR_SCHEMAS,
    ContractError,
)
from enquete.sources.star import Star, load_star

__all__ = ["ANSWER_COLUMNS", "LANDING_SCHEMA", "REQUIRED_SHEETS", "STAR_SCHEMAS",
           "ContractError", "Star", "load_star"]
