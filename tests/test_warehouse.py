"""Replacing tables, also after a write that failed."""

import pytest
from pyspark.sql import functions as F

from lakeloom.session import scratch_dir
from lakeloom.warehouse import Warehouse


def test_a_failed_write_keeps_the_table_and_can_be_repeated(spark):
    store = Warehouse(spark, scratch_dir(spark, "warehouse-test"))
    good = spark.range(5)
    bad = good.select(F.when(F.col("id") == 3, F.raise_error(F.lit("unreadable"))).otherwise(F.col("id")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="unreadable"):
        store.write("silver.rows", bad)
    assert not store.exists("silver.rows")
    store.write("silver.rows", good)
    with pytest.raises(Exception, match="unreadable"):
        store.write("silver.rows", bad)
    assert store.read("silver.rows").count() == 5
    assert store.write("silver.rows", spark.range(7)).count() == store.read("silver.rows").count() == 7
