"""Odds expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Book columns of the historical American-odds file, in file order.
AMERICAN_BOOKS = ["draftkings", "betmgm", "caesars", "fanduel", "betway",
                  "book1", "book2", "book3"]

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def american_number(text: Column) -> Column:
    """The trimmed text as a number (a leading ``+`` allowed); NULL for anything else."""
    t = F.trim(text)
    return F.when(t.rlike(_NUMBER), F.regexp_replace(t, r"^\+", "").try_cast("double"))


def american_to_decimal(text: Column) -> Column:
    """American price text to decimal odds: +o gives o/100 + 1, -o gives 100/o + 1, 0 gives 1.0."""
    o = american_number(text)
    return (F.when(o > 0, o / 100.0 + 1.0)
            .when(o < 0, F.lit(100.0) / F.abs(o) + 1.0)
            .when(o == 0, F.lit(1.0)))


def valid_price(price: Column) -> Column:
    """A usable decimal price: neither NULL nor NaN."""
    return price.isNotNull() & ~F.isnan(price)
