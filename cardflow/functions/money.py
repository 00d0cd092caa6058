"""Money arithmetic that does not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(amount: Column, scale: int = 2) -> Column:
    """Round a double half away from zero to ``scale`` decimals as an exact
    decimal.  NaN, infinities and out-of-range values become NULL."""
    return amount.try_cast(f"decimal(28,{scale})")


def money_sum(amount: Column, scale: int = 2) -> Column:
    """Sum of amounts each rounded to ``scale`` decimals, returned as double.

    Summing exact decimals makes the total independent of the order in which
    partial aggregates meet, so batch, streaming and merged totals agree to
    the cent.  NULL amounts are skipped; an all-NULL group gives NULL.
    """
    return F.sum(round_money(amount, scale)).cast("double")
