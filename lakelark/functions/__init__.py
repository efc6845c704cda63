"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from lakelark.functions.dates import (date_key, date_offset, date_parts, day_floor,
                                      epoch_millis_to_date, months_between_ym,
                                      snapshot_stamp)
from lakelark.functions.money import discount_pct, exact_sum, growth_pct

__all__ = [
    "date_key", "date_offset", "date_parts", "day_floor", "epoch_millis_to_date",
    "months_between_ym", "snapshot_stamp", "discount_pct", "exact_sum", "growth_pct",
]
