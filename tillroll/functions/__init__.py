"""Column helpers."""

from tillroll.functions.columns import (
    date_mdy, date_ymd, folded, folded_rtrim, full_name, int_mean, is_weekend, line_total,
    month_name, parent_path, path_depth, week_of_year, weekday_name,
)

__all__ = [
    "date_mdy", "date_ymd", "folded", "folded_rtrim", "full_name", "int_mean", "is_weekend",
    "line_total", "month_name", "parent_path", "path_depth", "week_of_year", "weekday_name",
]
