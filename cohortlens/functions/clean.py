"""Value cleaning expressions for the delivered tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.dates import col_

# The two chambers a term can belong to.
CHAMBERS = ("rep", "sen")
# Nominal term length in years per chamber, used to impute a missing term end.
TERM_YEARS = {"rep": 2, "sen": 6}
# The normalized gender codes kept by the legislator dimension.
GENDERS = ("M", "F")


def upper_trim(c: Column | str) -> Column:
    """Trim white space and upper-case; NULL stays NULL."""
    return F.upper(F.trim(col_(c)))


def chamber(c: Column | str) -> Column:
    """``term_type`` trimmed and lower-cased when it is ``rep`` or ``sen``, else NULL."""
    t = F.lower(F.trim(col_(c)))
    return F.when(t.isin(*CHAMBERS), t)


def chamber_rtrim(c: Column | str) -> Column:
    """``term_type`` compared ignoring case and trailing spaces only; a leading space or
    any other value gives NULL."""
    t = F.lower(F.rtrim(col_(c)))
    return F.when(t.isin(*CHAMBERS), t)


def clean_gender(c: Column | str) -> Column:
    """Gender trimmed and upper-cased; anything other than M or F becomes NULL."""
    g = upper_trim(c)
    return F.when(g.isin(*GENDERS), g)


def imputed_end(start: Column | str, term_type: Column | str) -> Column:
    """End date implied by the chamber: start plus the chamber's nominal years (February 29
    becomes February 28); NULL for any other type."""
    ch = chamber_rtrim(term_type)
    years = F.when(ch == "rep", F.lit(TERM_YEARS["rep"])).when(ch == "sen", F.lit(TERM_YEARS["sen"]))
    return F.add_months(col_(start), years * 12)
