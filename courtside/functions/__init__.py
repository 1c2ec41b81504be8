"""Column expressions shared by the plans."""

from courtside.functions.cleaning import (blank_as_zero, clock_to_seconds,
                                          starter_flag, strip_newlines_spaces,
                                          text_length, whole_number)
from courtside.functions.rounding import (minutes, population_variance, ratio,
                                          with_population_stddevs, with_sample_stddevs)

__all__ = [
    "blank_as_zero", "clock_to_seconds", "minutes",
    "population_variance", "ratio", "with_population_stddevs", "with_sample_stddevs", "starter_flag",
    "strip_newlines_spaces", "text_length", "whole_number",
]
