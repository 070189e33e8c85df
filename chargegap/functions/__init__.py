"""Column expressions used across the jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from .expressions import (
    DC_FAST_TOKENS, STATUS_LABELS, REGION_LABELS, scaled_ratio, trim_spaces, normalize_upper,
    flag_dc_fast, decode_status, split_connectors, lenient_long, lenient_double, lenient_date,
    iso_timestamp_utc, strip_whitespace, is_plain_integer, pad_fips, region_label,
    iso_state_code, compact_number, half_up_double, blank_to_null, connectors_to_json,
    connectors_from_json, exact_mean,
)

__all__ = [
    "DC_FAST_TOKENS", "STATUS_LABELS", "REGION_LABELS", "scaled_ratio", "trim_spaces",
    "normalize_upper", "flag_dc_fast", "decode_status", "split_connectors", "lenient_long",
    "lenient_double", "lenient_date", "iso_timestamp_utc", "strip_whitespace",
    "is_plain_integer", "pad_fips", "region_label", "iso_state_code", "compact_number",
    "half_up_double", "blank_to_null", "connectors_to_json", "connectors_from_json", "exact_mean",
]
