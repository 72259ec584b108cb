"""Series that never move must not end a job, nor change what other series get."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import macro_jobs, market_jobs, model_jobs, system_jobs
from tidemark.session import work_dir

JOBS = [macro_jobs.adf_test, macro_jobs.kpss_test, macro_jobs.stationarity_report, macro_jobs.integration_order, macro_jobs.dfgls_test,
        macro_jobs.levene_test, model_jobs.zivot_andrews_test, system_jobs.johansen_trace, system_jobs.equilibrium_error,
        system_jobs.vecm_fit_forecast, system_jobs.vecm_impulse_responses, system_jobs.vecm_residuals,
        market_jobs.garch_fit, market_jobs.asymmetric_volatility_fit]


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    """Some series and two instruments, and the same with one region's bill rate and price index and one price held fixed."""
    source = f"{data_dir}/sf0.001"
    read = lambda name: spark.read.parquet(f"{source}/{name}.parquet")
    series = read("series").where(F.col("concept").isin("yield_10y", "bill_3m", "cpi", "gdp_real"))
    region, step = "copied", 1_000_000  # a second region with yields, copied from the first
    copied = series.where("concept <> 'gdp_real'").withColumns({"series_id": F.col("series_id") + step, "region_code": F.lit(region),
                                                                "code": F.concat(F.lit("copied."), "code")})
    flat_ids = [r[0] for r in copied.where(F.col("concept").isin("bill_3m", "cpi")).select("series_id").collect()]
    releases = read("observations")
    releases = releases.union(releases.withColumn("series_id", F.col("series_id") + step))
    series = series.union(copied)
    ids = [r[0] for r in read("daily_bars").groupBy("instrument_id").count().orderBy(F.desc("count"), "instrument_id").limit(2).collect()]
    bars = read("daily_bars").where(F.col("instrument_id").isin(ids) & (F.col("day") >= "2020-01-01"))
    observations = releases.join(series.select("series_id"), "series_id", "left_semi")
    folders = []
    for fixed in (False, True):
        folder = work_dir(spark, "flat-series-test", fresh=True)
        value = F.when(F.col("series_id").isin(flat_ids) & F.lit(fixed), F.lit(2.0)).otherwise(F.col("value"))
        close = F.when((F.col("instrument_id") == ids[0]) & F.lit(fixed), F.lit(50.0)).otherwise(F.col("close"))
        for name, df in {"series": series, "observations": observations.withColumn("value", value), "instruments": read("instruments"),
                         "daily_bars": bars.withColumn("close", close), "recessions": read("recessions")}.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        folders.append(folder)
    return folders, {"region_code": [region], "series_id": flat_ids, "instrument_id": [ids[0]]}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_others_keep_their_results(spark, tables, job):
    (usual, with_flat), touched = tables
    want, got = job(spark, usual).toPandas(), job(spark, with_flat).toPandas()
    key = next(k for k in touched if k in want.columns)
    rest = [df[~df[key].isin(touched[key])].sort_values(list(df.columns[:4]), ignore_index=True) for df in (want, got)]
    assert len(rest[0]) > 0
    for column in want.columns:
        a, b = (df[column] for df in rest)
        if a.dtype == float:
            assert ((a - b).abs().fillna(0) <= 1e-8 * a.abs().fillna(0) + 1e-12).all() and (a.isna() == b.isna()).all(), column
        else:
            assert list(a) == list(b), column
