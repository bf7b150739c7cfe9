import datetime as dt

from pyspark.sql import functions as F

from tickvault.operators import classifier


def test_split_time_holds_out_the_newest_share(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(f"k{i}", t0 + dt.timedelta(minutes=7 * i), i % 2) for i in range(101)]
    df = spark.createDataFrame(rows, "fact_sk string, event_time timestamp, target_direction_next_6h int")
    s = classifier.split_time(df, 0.2)
    assert s == t0 + dt.timedelta(minutes=7 * 80)  # 21 of 101 rows lie at or after it
    assert df.where(F.col("event_time") >= F.lit(s)).count() == 21
