"""Column expressions shared by the operators.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so the work stays inside whole-stage code generation on the executors.
"""

from rentlens.functions.columns import (
    DECIMAL_PATTERN,
    POSTED_PATTERN,
    PRICE_PATTERN,
    lower_keys,
    parse_posted,
    parse_price,
    price_is_valid,
    round_half_up,
    split_position,
    weekday,
)

__all__ = [
    "DECIMAL_PATTERN", "POSTED_PATTERN", "PRICE_PATTERN", "lower_keys", "parse_posted",
    "parse_price", "price_is_valid", "round_half_up", "split_position", "weekday",
]
