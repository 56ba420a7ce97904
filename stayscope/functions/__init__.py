"""Reusable column expressions for cleaning listing and census text."""

from stayscope.functions.cleaning import (
    NULL_TOKENS,
    is_active,
    is_null_or_token,
    normalize_key,
    null_if_token,
    parse_cents,
    parse_money,
    parse_scrape_date,
    parse_whole_number,
    percent,
    source_month,
    strip_code_prefix,
)

__all__ = [
    "NULL_TOKENS",
    "is_active",
    "is_null_or_token",
    "normalize_key",
    "null_if_token",
    "parse_cents",
    "parse_money",
    "parse_scrape_date",
    "parse_whole_number",
    "percent",
    "source_month",
    "strip_code_prefix",
]
