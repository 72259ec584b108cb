import os
import tempfile

from pyspark.sql import functions as F

from tidemark.sources import files, panel
from tidemark.sources.tables import read_table


def test_series_files_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    obs, series = read_table(spark, root, "observations"), read_table(spark, root, "series")
    out = tempfile.mkdtemp(prefix="series-files-")
    panel.export_series_files(spark, panel.final_values(obs), series, out)
    back = files.read_series_files(spark, out).toPandas().sort_values(["series", "ts"]).reset_index(drop=True)
    want = (panel.final_values(obs).join(series.select("series_id", "code"), "series_id")
            .select(F.col("code").alias("series"), "ts", "value").toPandas()
            .sort_values(["series", "ts"]).reset_index(drop=True))
    assert len(back) == len(want) > 0
    assert (back["series"] == want["series"]).all() and (back["ts"] == want["ts"]).all()
    assert ((back["value"] - want["value"]).abs() <= 1e-12 * want["value"].abs().clip(lower=1)).all()


def test_read_series_files_and_merge(spark):
    # made-up extracts: two parts overlap on one date, and one value is missing (".")
    d = tempfile.mkdtemp(prefix="extracts-")
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write("date,CLAIMS\n2020-01-04,210000\n2020-01-11,.\n")
    with open(os.path.join(d, "b.csv"), "w") as fh:
        fh.write("date,CLAIMS\n2020-01-11,215000\n2020-01-18,220000\n")
    a = files.read_series_files(spark, os.path.join(d, "a.csv"))
    b = files.read_series_files(spark, os.path.join(d, "b.csv"))
    got = {(r.series, str(r.ts)): r.value for r in files.merge_extracts([a, b]).collect()}
    assert got == {("CLAIMS", "2020-01-04"): 210000.0, ("CLAIMS", "2020-01-11"): None,
                   ("CLAIMS", "2020-01-18"): 220000.0}


def test_series_files_are_opened_once(spark):
    # made-up files: other line ends, blank lines, and one file without a header
    d = tempfile.mkdtemp(prefix="extracts-")
    for name, text in (("a.csv", "Date,CLAIMS\r\n2020-01-04,210000\r\n\r\n2020-01-11,.\r\n"), ("b.csv", "date, GDP\n2020-01-01,1.5"), ("c.csv", "2020-01-01,7\n")):
        with open(os.path.join(d, name), "w", newline="") as fh:
            fh.write(text)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    got = files.read_series_files(spark, d)
    assert spark.conf.get(setting) == before
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Join" not in plan
    assert sorted((r.series, str(r.ts), r.value) for r in got.collect()) == [
        ("CLAIMS", "2020-01-04", 210000.0), ("CLAIMS", "2020-01-11", None), ("GDP", "2020-01-01", 1.5)]


def test_headers_are_read_once_per_file(spark, tmp_path):
    # made-up files: an empty one, one without a name, a header below a row, and a date that comes twice
    for name, text in (("a.csv", ""), ("b.csv", "date\n2020-01-01,1\n"), ("c.csv", "2020-01-01,2\n Date ,CPI\n,3\n2020-02-01\n"), ("d.csv", "date,GDP\n2020-01-01,4\n2020-01-01,4\n")):
        (tmp_path / name).write_text(text)
    got = files.read_series_files(spark, str(tmp_path))
    per_line, _, per_file = got._jdf.queryExecution().executedPlan().toString().partition("Generate explode")
    assert "regexp" in per_file and "regexp" not in per_line
    assert sorted((r.series, str(r.ts), r.value) for r in got.collect()) == [
        ("CPI", "2020-01-01", 2.0), ("CPI", "2020-02-01", None), ("GDP", "2020-01-01", 4.0), ("GDP", "2020-01-01", 4.0)]
