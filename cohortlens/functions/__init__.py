from cohortlens.functions.clean import (
    chamber,
    chamber_rtrim,
    clean_gender,
    imputed_end,
    upper_trim,
)
from cohortlens.functions.dates import (
    add_years,
    calendar,
    century_of,
    century_of_year,
    decade_of,
    month_series,
    month_starts,
    whole_years_between,
    year_diff,
    year_end_years,
    year_ends,
)

__all__ = [
    "add_years",
    "calendar",
    "century_of",
    "century_of_year",
    "chamber",
    "chamber_rtrim",
    "clean_gender",
    "decade_of",
    "imputed_end",
    "month_series",
    "month_starts",
    "upper_trim",
    "whole_years_between",
    "year_diff",
    "year_end_years",
    "year_ends",
]
