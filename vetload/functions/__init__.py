"""Column builders: text cleaning, dates, money, labels and prices."""

from vetload.functions.datetime import (
    as_wall_clock,
    coerce_int,
    drop_timezone,
    format_date,
    format_timestamp,
    month_from_text,
    month_of,
    month_text_to_int,
    nanos_to_wall_clock,
    parse_timestamp_text,
    round_to_minute,
    year_from_text,
    year_of,
    year_text_to_int,
    zoned_to_wall_clock,
)
from vetload.functions.pricing import list_price, list_value
from vetload.functions.text import (
    clean_text,
    code_equals,
    code_in,
    contains_any,
    document_label,
    looks_zoned,
    normalise_code,
    output_name,
    output_name_text,
    parse_money,
    period_label,
    strip_white_space,
    strip_zone_suffix,
)

__all__ = [
    "as_wall_clock", "clean_text", "code_equals", "code_in", "coerce_int", "contains_any",
    "document_label", "drop_timezone", "format_date", "format_timestamp", "list_price",
    "list_value", "looks_zoned", "month_from_text", "month_of", "month_text_to_int",
    "nanos_to_wall_clock", "normalise_code", "output_name", "output_name_text",
    "parse_money", "parse_timestamp_text", "period_label", "round_to_minute",
    "strip_white_space", "strip_zone_suffix", "year_from_text", "year_of",
    "year_text_to_int", "zoned_to_wall_clock",
]
