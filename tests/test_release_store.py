import os

from tidemark.session import work_dir
from tidemark.sources import panel as src
from tidemark.sources.tables import read_table

COLS = ["series_id", "ts", "value", "release", "released_at"]


def test_batch_upserts_resume_and_equal_final_values(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    obs, series = read_table(spark, root, "observations"), read_table(spark, root, "series")
    store = work_dir(spark, "release-store-test", fresh=True)
    # a stop after the first batches, then a resumed run, then a rerun that must change nothing
    src.merge_release_batches(spark, obs, series, store, batches_per_commit=300, stop_after=150)
    first = src.merge_release_batches(spark, obs, series, store, batches_per_commit=300).select(*COLS)
    again = src.merge_release_batches(spark, obs, series, store, batches_per_commit=300).select(*COLS)
    want = src.final_values(obs).join(series.select("series_id"), "series_id", "left_semi").select(*COLS)
    assert first.count() == want.count() > 0
    assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
    assert again.exceptAll(first).count() == 0 and again.count() == first.count()


def test_rows_that_arrive_after_a_stop_are_merged(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    day = lambda m, d: dt.datetime(2020, m, d)
    rows = [(1, dt.date(2020, 1, 1), 1.0, 1, day(2, 3), "final"), (1, dt.date(2020, 2, 1), 2.0, 1, day(2, 9), "final")]
    late = [(1, dt.date(2020, 3, 1), 3.0, 1, day(2, 20), "final"), (1, dt.date(2020, 1, 1), 1.5, 2, day(3, 1), "final")]
    schema = "series_id long, ts date, value double, release int, released_at timestamp, status string"
    series = spark.createDataFrame([(1, "M")], "series_id long, frequency string")
    panel = lambda df: sorted((str(r.ts), r.value) for r in df.collect())
    store = work_dir(spark, "release-store-test", fresh=True)
    src.merge_release_batches(spark, spark.createDataFrame(rows, schema), series, store)
    # later the same month, given only the new rows
    got = panel(src.merge_release_batches(spark, spark.createDataFrame(late, schema), series, store))
    assert got == [("2020-01-01", 1.5), ("2020-02-01", 2.0), ("2020-03-01", 3.0)]
    # a stop between the log's write and the state's: the same log without a state record
    other = work_dir(spark, "release-store-test", fresh=True)
    spark.read.parquet(f"{store}/log").where(F.col("batch") == 202002).write.partitionBy("batch").parquet(f"{other}/log")
    assert panel(src.merge_release_batches(spark, spark.createDataFrame(late, schema), series, other)) == got


def test_a_month_of_releases_is_one_file(spark):
    import datetime as dt
    rows = [(i, dt.date(2020, 1, 1), float(i), 1, dt.datetime(2020, month, 3), "final") for i in range(40) for month in (2, 3)]
    obs = spark.createDataFrame(rows, "series_id long, ts date, value double, release int, released_at timestamp, status string").repartition(8)
    series = spark.createDataFrame([(i, "M") for i in range(40)], "series_id long, frequency string")
    store = work_dir(spark, "release-store-test", fresh=True)
    assert src.merge_release_batches(spark, obs, series, store).count() == 40
    assert len(spark.read.parquet(f"{store}/log").inputFiles()) == 2
