"""Column expressions used across the jobs.

All are built from Spark's native functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from procura.functions.text import (
    filled, join_skip_nulls, strip_leading_zeros, strip_zeros_if_digits, pad_code,
    remove_characters, suffix_code, key_part, extract_code, slugify, slug_label,
    title_words, strip_upload_prefix, standardize_case, all_digits, strip_whitespace,
)
from procura.functions.flags import (
    blocked_flag, is_blocked, one_time_vendor, verdict, tag_when, mask_by_key,
    intercompany_flag, validity_status, live_status_number,
)
from procura.functions.money import rescale_currency, convert_amount, unit_price

__all__ = [
    "filled", "join_skip_nulls", "strip_leading_zeros", "strip_zeros_if_digits", "pad_code",
    "remove_characters", "suffix_code", "key_part", "extract_code", "slugify", "slug_label",
    "title_words", "strip_upload_prefix", "standardize_case", "all_digits", "strip_whitespace",
    "blocked_flag", "is_blocked", "one_time_vendor", "verdict", "tag_when", "mask_by_key",
    "intercompany_flag", "validity_status", "live_status_number",
    "rescale_currency", "convert_amount", "unit_price",
]
