"""Column-level building blocks: name and code normalization, measures, formats."""

from flowlens.functions.measures import (
    MEASURE_TYPE,
    as_measure,
    format_measure,
    total,
    usd,
    whole_units,
)
from flowlens.functions.text import code_prefix, flow_code, has_code, norm_text, strip_leading_zeros

__all__ = [
    "MEASURE_TYPE",
    "as_measure",
    "code_prefix",
    "flow_code",
    "format_measure",
    "has_code",
    "norm_text",
    "strip_leading_zeros",
    "total",
    "usd",
    "whole_units",
]
