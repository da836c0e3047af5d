"""Failures that must be seen: unreadable progress, late requests, and tables that are not as declared."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from rowkeep.sources import bodies, outputs
from rowkeep.sources.tables import SCHEMAS, load

JSON = "application/json"


def _posts(spark, rows):
    """Made-up book submissions (seq, id, title)."""
    full = [(seq, None, None, JSON, f'{{"id": {key}, "id": {key}, "title": "{title}", "authour": "A"}}') for seq, key, title in rows]
    return spark.createDataFrame(full, SCHEMAS["book_posts"])


def test_read_back_sees_wrong_types_and_nulls(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType())])
    good, typed, nulls = (str(tmp_path / n) for n in ("good", "typed", "nulls"))
    spark.createDataFrame([(1, "a")], "id long, name string").write.parquet(good)
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(typed)
    spark.createDataFrame([(None, "a")], "id long, name string").write.parquet(nulls)
    outputs.check_read_back(spark, good, schema, 1)
    for path, rows in ((typed, 1), (nulls, 1), (good, 2)):
        with pytest.raises(ValueError):
            outputs.check_read_back(spark, path, schema, rows)


@pytest.mark.parametrize("number", ["12345678.0", "9007199254740993.0", "7.50", "0.0001", "-3", "1e3"])
def test_numbers_keep_their_text(spark, number):
    # Made up: digits inside strings must stay as they are.
    body = f'{{"a\\"1": "x 5, \\"6\\": 7", "id": {number}, "n": [1, {{"k": 2}}]}}'
    df = spark.createDataFrame([(body,)], "payload string").withColumns(bodies._json_columns(bodies.F.col("payload")))
    raws = df.first()["_raws"]
    assert raws["id"] == number
    assert raws['a"1'] == 'x 5, "6": 7'
