"""Column expressions: ratio rounding, text normalization, lenient typing,
connector parsing and display labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "DC_FAST_TOKENS", "STATUS_LABELS", "REGION_LABELS", "scaled_ratio", "trim_spaces",
    "normalize_upper", "flag_dc_fast", "decode_status", "split_connectors", "lenient_long",
    "lenient_double", "lenient_date", "iso_timestamp_utc", "strip_whitespace", "is_plain_integer",
    "pad_fips", "region_label", "iso_state_code", "compact_number", "half_up_double",
    "blank_to_null", "connectors_to_json", "connectors_from_json", "exact_mean",
]

# Connector tokens that mark a DC fast charger (exact, case-sensitive match).
DC_FAST_TOKENS = ("CCS", "CHADEMO", "TESLA", "J3400")

# Station status codes and their labels; any other code is "Unknown".
STATUS_LABELS = {"E": "Open", "P": "Planned", "T": "Temp Unavailable"}
UNKNOWN_STATUS = "Unknown"

# Region codes and their display names.
REGION_LABELS = {"NE": "Northeast", "SE": "Southeast", "MW": "Midwest", "SW": "Southwest",
                 "W": "West"}

_NUMERAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_PLAIN_INTEGER = r"^[+-]?\d+$"
# ISO date-time: date, 'T' or space, time with optional fraction, optional zone.
_ISO_TS = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_ratio(num: Column | str, den: Column | str, per: int = 1, digits: int = 2,
                 quotient_scale: int = 6) -> Column:
    """``num / den`` rounded half up to ``quotient_scale`` decimals, times ``per``,
    then rounded half up to ``digits`` decimals; exact decimal arithmetic, returned
    as a double.  NULL when either side is NULL or ``den`` is 0.

    Dividing two ``decimal(38,0)`` values yields ``decimal(38,6)`` rounded half
    up, which is exactly the six-decimal quotient the published figures use.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    q = F.try_divide(n, d)
    if quotient_scale != 6:
        q = F.round(F.try_divide(n.cast("decimal(38,18)"), d), quotient_scale)
    return F.round(q * F.lit(per).cast("decimal(20,0)"), digits).cast("double")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_col(c))


def normalize_upper(c: Column | str) -> Column:
    """Trim spaces, then upper-case with Unicode rules (NULL stays NULL)."""
    return F.upper(F.trim(_col(c)))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def flag_dc_fast(connectors: Column | str, tokens: Iterable[str] = DC_FAST_TOKENS) -> Column:
    """True when the connector list holds one of ``tokens`` exactly; never NULL."""
    wanted = F.array(*[F.lit(t) for t in tokens])
    return F.coalesce(F.arrays_overlap(_col(connectors), wanted), F.lit(False))


def decode_status(code: Column | str) -> Column:
    """Status code to label: E Open, P Planned, T Temp Unavailable, else Unknown."""
    c = _col(code)
    expr = None
    for key, label in STATUS_LABELS.items():
        expr = (F.when(c == key, label) if expr is None else expr.when(c == key, label))
    return expr.otherwise(UNKNOWN_STATUS)


def split_connectors(text: Column | str) -> Column:
    """Split connector text on runs of whitespace; blank or NULL gives []."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(r"(\S+)"), 1)


def lenient_long(text: Column | str) -> Column:
    """Numeral (optional surrounding spaces) rounded half away from zero to a
    bigint; anything else gives NULL."""
    c = _col(text)
    num = F.trim(c).try_cast("decimal(38,18)")
    return F.when(c.rlike(_NUMERAL), F.round(num, 0)).try_cast("bigint")


def lenient_double(text: Column | str) -> Column:
    """Numeral as a double; anything else (NaN, Infinity, blank) gives NULL."""
    c = _col(text)
    return F.when(c.rlike(_NUMERAL), F.trim(c).try_cast("double"))


def lenient_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``MM/DD/YYYY`` as a date; anything else gives NULL."""
    c = F.trim(_col(text))
    iso = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(c, "MM/dd/yyyy"))
    return F.coalesce(iso, us)


def iso_timestamp_utc(text: Column | str) -> Column:
    """ISO-8601 date and time (``T`` or space), with ``Z``, an offset or no zone
    (taken as UTC), converted to a zone-less UTC timestamp.  Anything else gives
    NULL.  Independent of the session time zone."""
    c = _col(text)
    ok = c.rlike(_ISO_TS)
    local = F.concat_ws(" ", F.regexp_extract(c, _ISO_TS, 1), F.regexp_extract(c, _ISO_TS, 2))
    zone = F.regexp_extract(c, _ISO_TS, 4)
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    minutes = (F.substring(digits, 1, 2).try_cast("int") * 60
               + F.coalesce(F.substring(digits, 3, 2).try_cast("int"), F.lit(0)))
    signed = F.when(zone.startswith("-"), -minutes).when(zone.startswith("+"), minutes).otherwise(0)
    ts = local.try_cast("timestamp_ntz")
    return F.when(ok, F.timestamp_add("MINUTE", -signed, ts))


def is_plain_integer(text: Column | str) -> Column:
    """Optional sign then digits, nothing else."""
    return _col(text).rlike(_PLAIN_INTEGER)


def pad_fips(c: Column | str) -> Column:
    """Left-pad a FIPS code with zeros to two characters, never cutting it."""
    c = _col(c)
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def region_label(code: Column | str) -> Column:
    """Region code to its readable name; an unknown code is kept as it is."""
    pairs = []
    for key, label in REGION_LABELS.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(code)), _col(code))


def iso_state_code(state: Column | str) -> Column:
    """ISO 3166-2 subdivision code: 'US-' followed by the state code."""
    return F.concat(F.lit("US-"), _col(state))


def half_up_double(x: Column, digits: int) -> Column:
    """Round a double half up at ``digits`` decimals via exact decimal rounding."""
    return F.round(x.cast("decimal(38,12)"), digits).cast("double")


def compact_number(value: Column | str) -> Column:
    """Display label: from a million, two decimals and 'M'; from a thousand, one
    decimal and 'k'; otherwise comma-grouped with up to three decimals."""
    v = _col(value).cast("double")
    millions = F.format_number(half_up_double(v / 1e6, 2), 2)
    thousands = F.format_number(half_up_double(v / 1e3, 1), 1)
    plain = F.regexp_replace(F.format_number(half_up_double(v, 3), 3), r"\.?0+$", "")
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(F.abs(v) >= 1e6, F.concat(F.regexp_replace(millions, ",", ""), F.lit("M")))
            .when(F.abs(v) >= 1e3, F.concat(F.regexp_replace(thousands, ",", ""), F.lit("k")))
            .otherwise(plain))


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL; other values are kept."""
    return F.nullif(_col(c), F.lit(""))


def connectors_to_json(c: Column | str) -> Column:
    """A connector list as JSON text (for text-only staging)."""
    return F.to_json(_col(c))


def connectors_from_json(c: Column | str) -> Column:
    """JSON text back to a connector list; malformed text gives NULL."""
    return F.from_json(_col(c), "array<string>")


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the plain mean of the non-NULL values, summed exactly in
    decimal and divided once, so the double result does not depend on the
    order in which partitions are added up.  For values with at most 18
    decimals (ratios rounded to a few places)."""
    x = _col(c)
    return F.try_divide(F.sum(x.cast("decimal(38,18)")), F.count(x)).cast("double")
