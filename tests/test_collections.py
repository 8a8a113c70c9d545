"""Laws of the collection jobs: reruns change nothing, appends happen once."""

import glob

import pyarrow.parquet as pq

from flocklens.functions.lists import parse_id_list
from flocklens.operators import users


def test_id_pieces_end_where_the_text_does(spark):
    rows = spark.createDataFrame([("12\n 7 +8 x",)], "s string").select(parse_id_list("s").alias("ids"))
    assert rows.first().ids == [7, 8]
