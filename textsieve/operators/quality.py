"""Cleaning and junk filters over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions import text as T

MIN_CHARS = 100
MAX_SYMBOL_RATIO = 0.3


def clean_content(df: DataFrame, source: str = "content", target: str = "text") -> DataFrame:
    """Add ``target``: the visible, whitespace-normalised text of ``source``."""
    return df.withColumn(target, T.html_to_text(F.col(source)))


def length_ok(text: F.Column, min_chars: int = MIN_CHARS) -> F.Column:
    return F.length(text) >= F.lit(min_chars)


def symbols_ok(text: F.Column, max_ratio: float = MAX_SYMBOL_RATIO) -> F.Column:
    # Exact for ratios given to one decimal place: count * 10 <= len * ratio * 10.
    scale = 1000
    return T.symbol_count(text) * F.lit(scale) <= F.length(text) * F.lit(int(round(max_ratio * scale)))


def filter_min_length(df: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep rows whose text has at least ``min_chars`` code points."""
    return df.filter(length_ok(F.col(text), min_chars))


def filter_symbol_ratio(df: DataFrame, text: str = "text", max_ratio: float = MAX_SYMBOL_RATIO) -> DataFrame:
    """Drop rows in which more than ``max_ratio`` of the characters are symbols."""
    return df.filter(symbols_ok(F.col(text), max_ratio))


def passes_filters(text: F.Column, min_chars: int = MIN_CHARS, max_ratio: float = MAX_SYMBOL_RATIO) -> F.Column:
    """Both quality tests, length first so the symbol count only runs on long texts."""
    return F.when(length_ok(text, min_chars), symbols_ok(text, max_ratio)).otherwise(F.lit(False))
