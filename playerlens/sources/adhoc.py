"""Ad-hoc SQL over named inputs.

The caller's SQL text runs with Spark SQL against temporary views of the
inputs it names. Views are session-scoped and named by the caller, so two
calls with different inputs never see each other's tables as long as they
use different names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, tables: "dict[str, DataFrame]", args: "dict | None" = None) -> DataFrame:
    """Register each input under its name and run ``query``.

    ``args`` binds named parameters (``:name`` in the text) as literals, so
    values never need to be pasted into the SQL string.
    """
    if not tables:
        raise ValueError("name at least one input table")
    for name, df in tables.items():
        if not name.isidentifier():
            raise ValueError(f"table name {name!r} is not a plain identifier")
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or None)
