"""Jobs that fit many models: an ARMA at every forecast origin, and every form of exponential smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import add_periods
from tidemark.operators.model_search import series_arrays
from tidemark.operators.origin_fits import FIT_COLUMNS, fit_origins
from tidemark.operators.smoothing_choice import best_smoothing_model, fit_smoothing_models
from tidemark.plans.common import level_run, panel, with_growth


def rolling_origin_arima(spark: SparkSession, root: str, window: int = 40, horizons: tuple[int, ...] = (1, 4)) -> DataFrame:
    """ARIMA(1,1,1) with drift on log GDP, estimated at every origin from the last ``window`` quarters of growth, against the window's mean.

    One row per series, origin and horizon whose outcome is known. ``rmse_ratio`` compares both forecasts over the origins with a fit, and is the same for all rows of a series
    and horizon. Where no fit exists the row stays, without parameters and forecast.
    """
    growth = with_growth(panel(spark, root, concepts=["gdp_real"]), 400.0, name="g").where("g is not null")
    growth = growth.withColumn("run", F.col("pidx") - F.row_number().over(Window.partitionBy("series_id").orderBy("pidx")))
    along = Window.partitionBy("series_id", "run").orderBy("pidx")
    origins = growth.select("series_id", F.col("ts").alias("origin"), F.collect_list("g").over(along.rowsBetween(1 - window, 0)).alias("window"),
                            *(F.lead("g", h).over(along).alias(f"actual_{h}") for h in horizons))
    origins = origins.where((F.size("window") == window) & F.coalesce(*(f"actual_{h}" for h in horizons)).isNotNull())
    mean = F.aggregate("window", F.lit(0.0), lambda total, g: total + g) / window
    each = F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.col(f"mean_{h}").alias("mean"), F.col(f"se_{h}").alias("se"),
                                        F.col(f"actual_{h}").alias("actual")) for h in horizons))).alias("f")
    rows = (fit_origins(origins.withColumn("rw_mean", mean), horizons)
            .select("series_id", "origin", *FIT_COLUMNS, "rw_mean", each).where("f.actual is not null"))
    scored = Window.partitionBy("series_id", "f.h")
    squares = lambda forecast: F.sum(F.when(F.col("f.mean").isNotNull(), (F.col("f.actual") - F.col(forecast)) ** 2)).over(scored)
    return rows.select("series_id", "origin", "f.h", *FIT_COLUMNS, "f.mean", "f.se", "rw_mean", "f.actual",
                       F.sqrt(squares("f.mean") / F.nullif(squares("rw_mean"), F.lit(0.0))).alias("rmse_ratio"))


def ets_model_select(spark: SparkSession, root: str, horizon: int = 8, min_len: int = 40) -> DataFrame:
    """Forecast every series with the exponential-smoothing model that has the lowest small-sample AIC.

    Models differ in trend (none, additive, damped) and season (none, additive; weekly series have none). Series are in logs where all values are
    positive. Constant series and those with fewer than ``min_len`` periods in a row are left out.
    """
    run = level_run(panel(spark, root), min_len=min_len)
    arrays = (series_arrays(run, ["series_id", "frequency"], "pidx", ["ts", "y"])
              .where(F.array_min("y") < F.array_max("y")).select("series_id", "frequency", F.element_at("ts", -1).alias("last"), "y"))
    best = best_smoothing_model(fit_smoothing_models(arrays, horizon))
    return (best.select("series_id", "frequency", "last", "model", "aicc", F.posexplode("mean").alias("place", "mean"))
            .withColumn("h", F.col("place") + 1)
            .select("series_id", "h", add_periods("last", F.col("h"), "frequency").alias("ts"), "model", "aicc", "mean"))
