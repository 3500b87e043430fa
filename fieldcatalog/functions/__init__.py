"""Reusable column expressions: text cleaning, classification and dates."""

from fieldcatalog.functions.dates import parse_mixed_date
from fieldcatalog.functions.text import (
    EMAIL_PATTERN,
    fold_ascii,
    fold_ascii_text,
    is_email,
    nfc,
    strip_quote_pair,
    text_terms,
    type_suffix,
)

__all__ = [
    "EMAIL_PATTERN",
    "fold_ascii",
    "fold_ascii_text",
    "is_email",
    "nfc",
    "parse_mixed_date",
    "strip_quote_pair",
    "text_terms",
    "type_suffix",
]
