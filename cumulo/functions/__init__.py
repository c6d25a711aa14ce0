"""Column expressions used by the operators.

Everything here except :func:`fold_text` is a built-in Spark expression and
stays inside whole-stage code generation.
"""

from cumulo.functions.columns import (
    as_bound, day_of, epoch_to_utc, first_element, format_2dp, hour_of, magnitude,
    nan_to_null, next_day_start, parse_payload, round_measure, to_smallint,
)
from cumulo.functions.text import fold_text, fold_python

__all__ = [
    "as_bound", "day_of", "epoch_to_utc", "first_element", "format_2dp", "hour_of",
    "magnitude", "nan_to_null", "next_day_start", "parse_payload", "round_measure",
    "to_smallint", "fold_text", "fold_python",
]
