"""Date texts of the sources: four spellings read into one ``DATE``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: (exact-shape pattern, datetime pattern) of the accepted date spellings, in
#: order of preference: full month name, abbreviated month name, day/month/year
#: and ISO.
DATE_FORMS = [
    (r"^[A-Za-z]+ \d{1,2}, \d{4}$", "MMMM d, yyyy"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
]


def parse_date_text(c: Column, forms: list[tuple[str, str]] | None = None) -> Column:
    """The first accepted spelling that fits the trimmed text exactly; NULL otherwise."""
    text = F.trim(c)
    tries = [F.when(text.rlike(shape), F.try_to_date(text, fmt))
             for shape, fmt in (forms or DATE_FORMS)]
    return F.coalesce(*tries)


def parse_dmy(c: Column) -> Column:
    """A ``dd/mm/yyyy`` text as a date (NULL when it does not parse)."""
    return parse_date_text(c, [DATE_FORMS[2]])


def parse_iso(c: Column) -> Column:
    """A ``yyyy-mm-dd`` text as a date (NULL when it does not parse)."""
    return parse_date_text(c, [DATE_FORMS[3]])


def render_iso(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def render_dmy(d: Column) -> Column:
    return F.date_format(d, "dd/MM/yyyy")
