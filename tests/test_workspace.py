"""Tables that jobs write for a few steps."""

import pytest

from relkit.sources.workspace import PassingTable


def test_passing_tables_are_removed_also_after_a_failure(spark):
    with PassingTable(spark.range(5), "numbers") as table:
        total = table.selectExpr("sum(id)").first()[0]
        folder = table.inputFiles()[0].rpartition("/")[0]
    assert total == 10
    with pytest.raises(Exception):
        spark.read.parquet(folder)
    with pytest.raises(ZeroDivisionError), PassingTable(spark.range(5), "numbers") as table:
        folder = table.inputFiles()[0].rpartition("/")[0]
        1 / 0
    with pytest.raises(Exception):
        spark.read.parquet(folder)
