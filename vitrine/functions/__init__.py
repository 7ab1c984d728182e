"""Column expressions built from Spark built-ins; each runs inside generated code."""
from vitrine.functions.money import (
    exact_amount,
    half_up_ratio,
    line_amount,
    money_double,
    round_half_up,
    safe_ratio,
    to_cents,
)
from vitrine.functions.text import normalize_category, normalize_city
from vitrine.functions.times import (
    event_hour,
    event_timestamp,
    utc_compact_label,
    utc_millis_text,
    window_end_after,
)

__all__ = [
    
    "exact_amount", "half_up_ratio", "line_amount", "money_double", "round_half_up",
    "safe_ratio", "to_cents",
    "normalize_category", "normalize_city",
    "event_hour", "event_timestamp", "utc_compact_label", "utc_millis_text", "window_end_after",
]
