"""The lookup join gives the rows of an ordinary left join, whatever keys are frequent."""

from catchwise.operators.lookup import lookup
from tests.helpers import normalise


def test_equals_left_join(spark):
    rows = spark.range(6000).selectExpr("id", "case when id % 3 = 0 then 7 when id % 3 = 1 and id < 3000 then 8 when id % 50 = 2 then null else id end as key")
    table = spark.createDataFrame([(7, "seven"), (5, "five"), (99, "rare")], "key long, name string")
    got, want = lookup(rows, table, "key"), rows.join(table, "key", "left").select("id", "key", "name")
    assert got.columns == want.columns and normalise(got.collect()) == normalise(want.collect())
    assert lookup(rows.limit(0), table, "key").count() == 0
