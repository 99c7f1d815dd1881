"""Money summed as whole cents equals the exact decimal sum."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.functions.columns import from_cents, to_cents


def test_cents_round_trip_is_exact(spark):
    # Made-up amounts: negatives, NULL, the largest decimal(18,2), sub-cent steps.
    values = [Decimal("0.01"), Decimal("-0.01"), None, Decimal("9999999999999999.99"),
              Decimal("-9999999999999999.98"), Decimal("123.45"), Decimal("0.00")]
    schema = T.StructType([T.StructField("g", T.IntegerType()), T.StructField("x", T.DecimalType(18, 2))])
    df = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], schema)
    got = {
        r["g"]: r["s"]
        for r in df.groupBy("g").agg(from_cents(F.sum(to_cents("x", df.schema["x"].dataType))).alias("s")).collect()
    }
    want = {}
    for i, v in enumerate(values):
        want[i % 2] = want.get(i % 2, Decimal("0")) + (v or Decimal("0"))
    assert got == want


def test_cents_of_other_types_round_to_the_cent(spark):
    df = spark.createDataFrame([(1.005,), (2.0,), (None,)], "x double")
    got = [r[0] for r in df.select(to_cents("x", df.schema["x"].dataType)).collect()]
    assert got[1:] == [200, 0]
    assert got[0] in (100, 101)
