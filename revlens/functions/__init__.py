"""Native column expressions used by the operators."""

from revlens.functions.text import clean_text, split_words, strip_punctuation
from revlens.functions.values import (
    epoch_to_day,
    epoch_to_year,
    exact_mean,
    helpfulness_ratio,
    helpfulness_ratio_nullable,
    parse_int,
)

__all__ = [
    "clean_text",
    "split_words",
    "strip_punctuation",
    "epoch_to_day",
    "epoch_to_year",
    "exact_mean",
    "helpfulness_ratio",
    "helpfulness_ratio_nullable",
    "parse_int",
]
