"""Jobs over tables that are folders of part files, and values that once broke the decoders."""

import pytest
from pyspark.sql import functions as F

from tidewater.functions.records import behavior_value
from tidewater.plans import feeds, outputs
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("job, table", [(outputs.hourly_parquet_archive, "amount_events"), (outputs.stream_resume, "amount_events"),
                                        (outputs.relay_to_topic, "raw_lines"), (outputs.rolling_text_archive, "raw_lines"),
                                        (outputs.running_count_to_kv, "brand_info")])
def test_streams_read_every_part_file(spark, sf001, tmp_path, job, table):
    read_table(spark, sf001, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    rows = lambda base: sorted(map(str, job(spark, base).select(
        [F.round(c, 4).alias(c) if c == "total" else c for c in job(spark, base).columns]).collect()))
    assert rows(str(tmp_path)) == rows(sf001)


def test_long_quoted_values_decode(spark):
    text = 'x""' * 5000
    row = spark.createDataFrame([(f'1|2|"{text}"',)], "v string").select(*[c.alias(n) for n, c in behavior_value(F.col("v")).items()]).first()
    assert row.ok and len(row.behavior) == 10_000


def test_csv_does_not_trim(spark):
    lines = spark.createDataFrame([("1,a,b,1\r",), ("2,a,b,1",)], "line string")
    assert [r.brand_id for r in feeds.csv_rows(lines).collect()] == [2]
