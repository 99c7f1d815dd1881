"""De-duplication of repeated rows.

Exact repeats are grouped over every column (NULLs compare equal, nothing is
trimmed or case-folded) and counted. Hardly any row is a repeat, so rows are
dealt out before they are counted; a hot player is spread over all its distinct
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.operators.spread import spread


def distinct_with_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row with the number of input copies."""
    return spread(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
