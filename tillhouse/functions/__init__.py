"""Column functions: strict parsing of raw text, title case and calendar helpers."""

from tillhouse.functions.parsing import (
    is_blank,
    parse_date,
    parse_money,
    parse_quantity,
    parse_timestamp,
    trim_spaces,
)
from tillhouse.functions.text import title_case
from tillhouse.functions.calendar import (
    day_name,
    days_between,
    is_weekend,
    local_timestamp,
    month_boundaries_between,
    round_half_away,
)

__all__ = [
    "is_blank",
    "parse_date",
    "parse_money",
    "parse_quantity",
    "parse_timestamp",
    "trim_spaces",
    "title_case",
    "day_name",
    "days_between",
    "is_weekend",
    "local_timestamp",
    "month_boundaries_between",
    "round_half_away",
]
