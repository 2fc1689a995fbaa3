"""Column expressions: time parsing, value repair, data rules and JSON body checks."""

from tillroll.functions.jsonbody import body_check, json_members, rate_members
from tillroll.functions.repair import fill_missing, fix_country, fold_text, strip_capitals
from tillroll.functions.rules import (
    contains_word,
    is_cancellation,
    is_five_digit_code,
    is_valid_sale,
    not_valid_sale,
)
from tillroll.functions.timeparse import parse_any_time, parse_day_first, parse_iso_time, time_shape

__all__ = [
    "body_check", "json_members", "rate_members",
    "fill_missing", "fix_country", "fold_text", "strip_capitals",
    "contains_word", "is_cancellation", "is_five_digit_code", "is_valid_sale", "not_valid_sale",
    "parse_any_time", "parse_day_first", "parse_iso_time", "time_shape",
]
