"""Jobs over systems of series: vector autoregressions and cointegration.

A system is one region's quarterly growth, inflation and policy rate (or
its pair of interest rates). Coefficients come from one shared Gram
aggregation per region; responses, decompositions, eigenvalues and
forecasts are computed from the small model rows in ``mapInPandas``.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_pvalue, f_pvalue
from tidemark.functions.periods import period_index, period_start
from tidemark.operators.regression import gram, ols, solve_gram
from tidemark.operators.series_map import per_series
from tidemark.operators.transforms import longest_run
from tidemark.plans.common import panel

R = ["region_code"]
VARS = ["growth", "inflation", "rate"]


def _quarterly_means(p: DataFrame, concepts: list[str]) -> DataFrame:
    """Quarterly means of monthly concepts, kept only when all three months are present."""
    m = p.filter(F.col("concept").isin(concepts))
    q = m.groupBy("region_code", "concept", F.trunc("ts", "quarter").alias("quarter")).agg(
        F.avg("value").alias("v"), F.count("*").alias("n"))
    return q.filter(F.col("n") == 3)


def macro_system(spark: SparkSession, root: str, with_oil: bool = False) -> DataFrame:
    """Per region and quarter: growth, inflation, rate (and oil); the longest complete run."""
    monthly = ["cpi", "policy_rate"] + (["oil_price"] if with_oil else [])
    p = panel(spark, root, concepts=["gdp_real"] + monthly)
    q = _quarterly_means(p, monthly)
    gdp = p.filter(F.col("concept") == "gdp_real").select("region_code", F.lit("gdp_real").alias("concept"),
                                                         F.col("ts").alias("quarter"), F.col("value").alias("v"))
    allq = q.select("region_code", "concept", "quarter", "v").unionByName(gdp)
    wide = allq.groupBy("region_code", "quarter").agg(
        *[F.max(F.when(F.col("concept") == c, F.col("v"))).alias(c) for c in ["gdp_real"] + monthly])
    wide = wide.withColumn("qidx", period_index("quarter", F.lit("Q")))
    w = Window.partitionBy("region_code").orderBy("qidx")
    adj = F.lag("qidx").over(w) == F.col("qidx") - 1

    def g400(c):
        return F.when(adj & (F.col(c) > 0) & (F.lag(c).over(w) > 0), 400.0 * (F.log(c) - F.log(F.lag(c).over(w))))

    out = wide.select("region_code", "quarter", "qidx", g400("gdp_real").alias("growth"),
                      g400("cpi").alias("inflation"), F.col("policy_rate").alias("rate"),
                      *([g400("oil_price").alias("oil")] if with_oil else []))
    cols = VARS + (["oil"] if with_oil else [])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    out = out.withColumn("_all", F.when(cond, F.lit(1)))
    return longest_run(out, "_all", keys=R, idx="qidx").drop("_all")


def _with_lags(df: DataFrame, cols: list[str], p: int) -> DataFrame:
    w = Window.partitionBy(*R).orderBy("qidx")
    for lag in range(1, p + 1):
        for c in cols:
            df = df.withColumn(f"{c}_l{lag}", F.lag(c, lag).over(w))
    return df


def _lag_names(cols, p):
    return [f"{c}_l{lag}" for lag in range(1, p + 1) for c in cols]


def fit_var(sys_df: DataFrame, p: int = 2, exog: list[str] | None = None) -> DataFrame:
    """Equation-by-equation least squares VAR(p) per region on rows with all lags."""
    rows = _with_lags(sys_df, VARS, p).filter(F.col("pos") > p)
    xs = _lag_names(VARS, p) + (exog or [])
    return solve_gram(gram(rows, R, VARS + xs), R, len(VARS), True)


def _coef_matrices(coef, ny, p, k):
    B = np.asarray(coef, dtype=float).reshape(ny, k)  # equation-major: const, lag blocks
    c = B[:, 0]
    A = [B[:, 1 + i * ny:1 + (i + 1) * ny] for i in range(p)]
    return c, A


def _ma_matrices(A, H):
    n = A[0].shape[0]
    Phi = [np.eye(n)]
    for h in range(1, H + 1):
        Phi.append(sum(Phi[h - i] @ A[i - 1] for i in range(1, min(h, len(A)) + 1)))
    return Phi


def var_lag_order(spark: SparkSession, root: str, max_p: int = 8) -> DataFrame:
    """Log-determinant and AIC, BIC and HQ for VAR orders 1..max_p, each on its own sample."""
    sys_df = _with_lags(macro_system(spark, root), VARS, max_p)
    xs = _lag_names(VARS, max_p)
    fan = sys_df.withColumn("p", F.explode(F.sequence(F.lit(1), F.lit(max_p)))).filter(F.col("pos") > F.col("p"))
    fan = fan.select("region_code", "p", *VARS, *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in xs])
    g = gram(fan, ["region_code", "p"], VARS + xs).withColumn("nx", F.col("p") * len(VARS))
    m = solve_gram(g, ["region_code", "p"], len(VARS), True, used="nx").filter(F.col("status") == "ok")
    n = len(VARS)

    def crit(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                T = int(r["n"])
                E = np.asarray(r["resid_cov"], dtype=float).reshape(n, n) / T
                # With fewer rows to spare than variables the covariance is singular and can't be compared.
                ld = float(np.linalg.slogdet(E)[1]) if T - int(r["k"]) >= n else math.nan
                K = n * (n * int(r["p"]) + 1)
                rows.append({"region_code": r["region_code"], "p": int(r["p"]), "nobs": T, "logdet": ld,
                             "aic": ld + 2 * K / T, "bic": ld + K * math.log(T) / T,
                             "hq": ld + 2 * K * math.log(math.log(T)) / T})
            yield pd.DataFrame(rows, columns=["region_code", "p", "nobs", "logdet", "aic", "bic", "hq"])

    c = m.mapInPandas(crit, "region_code string, p int, nobs bigint, logdet double, aic double, bic double, hq double")
    wr = Window.partitionBy("region_code")
    for k in ("aic", "bic", "hq"):
        c = c.withColumn(f"best_{k}", F.coalesce(F.col(k) == F.min(k).over(wr), F.lit(False)))
    return c


def var_fit(spark: SparkSession, root: str, p: int = 2) -> DataFrame:
    """VAR(p) coefficients, errors and residual covariance per region and equation."""
    m = fit_var(macro_system(spark, root), p).filter(F.col("status") == "ok")
    terms = ["const"] + _lag_names(VARS, p)
    n = len(VARS)

    def rows(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                k = int(r["k"])
                dof = int(r["n"]) - k
                B = np.asarray(r["coef"]).reshape(n, k)
                SE = np.asarray(r["se"]).reshape(n, k)
                E = np.asarray(r["resid_cov"]).reshape(n, n) / dof
                for i, eq in enumerate(VARS):
                    for j, t in enumerate(terms):
                        out.append({"region_code": r["region_code"], "equation": eq, "term": t,
                                    "estimate": float(B[i, j]), "se": float(SE[i, j]),
                                    "cov_growth": float(E[i, 0]), "cov_inflation": float(E[i, 1]),
                                    "cov_rate": float(E[i, 2])})
            yield pd.DataFrame(out, columns=["region_code", "equation", "term", "estimate", "se", "cov_growth",
                                             "cov_inflation", "cov_rate"])

    return m.mapInPandas(rows, "region_code string, equation string, term string, estimate double, se double, "
                               "cov_growth double, cov_inflation double, cov_rate double")


def var_stability(spark: SparkSession, root: str, p: int = 2) -> DataFrame:
    """Companion-matrix eigenvalues of each region's VAR(p) and a stability flag."""
    m = fit_var(macro_system(spark, root), p).filter(F.col("status") == "ok")
    n = len(VARS)

    def rows(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                _, A = _coef_matrices(r["coef"], n, p, int(r["k"]))
                Fm = np.zeros((n * p, n * p))
                Fm[:n, :] = np.hstack(A)
                Fm[n:, :-n] = np.eye(n * (p - 1))
                ev = np.linalg.eigvals(Fm)
                ev = sorted(ev, key=lambda z: (-abs(z), -z.real, -z.imag))
                stable = bool(all(abs(z) < 1 for z in ev))
                for i, z in enumerate(ev, start=1):
                    out.append({"region_code": r["region_code"], "idx": i, "re": float(z.real), "im": float(z.imag),
                                "modulus": float(abs(z)), "stable": stable})
            yield pd.DataFrame(out, columns=["region_code", "idx", "re", "im", "modulus", "stable"])

    return m.mapInPandas(rows, "region_code string, idx int, re double, im double, modulus double, stable boolean")


def _orth_irf(r, p, H):
    n = len(VARS)
    k = int(r["k"])
    _, A = _coef_matrices(r["coef"], n, p, k)
    Sigma = np.asarray(r["resid_cov"]).reshape(n, n) / (int(r["n"]) - k)
    P = np.linalg.cholesky(Sigma)
    Phi = _ma_matrices(A, H)
    return [ph @ P for ph in Phi], Phi, Sigma


def var_impulse_responses(spark: SparkSession, root: str, p: int = 2, H: int = 20) -> DataFrame:
    """Orthogonalized (Cholesky: growth, inflation, rate) impulse responses for h = 0..H."""
    m = fit_var(macro_system(spark, root), p).filter(F.col("status") == "ok")

    def rows(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                Theta, _, _ = _orth_irf(r, p, H)
                for h, Th in enumerate(Theta):
                    for i, resp in enumerate(VARS):
                        for j, shock in enumerate(VARS):
                            out.append({"region_code": r["region_code"], "h": h, "response": resp, "shock": shock,
                                        "value": float(Th[i, j])})
            yield pd.DataFrame(out, columns=["region_code", "h", "response", "shock", "value"])

    return m.mapInPandas(rows, "region_code string, h int, response string, shock string, value double")


def var_fevd(spark: SparkSession, root: str, p: int = 2, H: int = 20) -> DataFrame:
    """Forecast-error variance shares by shock for horizons 1..H."""
    m = fit_var(macro_system(spark, root), p).filter(F.col("status") == "ok")

    def rows(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                Theta, _, _ = _orth_irf(r, p, H)
                acc = np.zeros((len(VARS), len(VARS)))
                for hz in range(1, H + 1):
                    acc = acc + Theta[hz - 1] ** 2
                    share = acc / acc.sum(axis=1, keepdims=True)
                    for i, v in enumerate(VARS):
                        for j, s in enumerate(VARS):
                            out.append({"region_code": r["region_code"], "horizon": hz, "variable": v, "shock": s,
                                        "share": float(share[i, j])})
            yield pd.DataFrame(out, columns=["region_code", "horizon", "variable", "shock", "share"])

    return m.mapInPandas(rows, "region_code string, horizon int, variable string, shock string, share double")


def var_forecast(spark: SparkSession, root: str, p: int = 2, H: int = 12, z: float = 1.959964) -> DataFrame:
    """Iterated forecasts with MSE from the moving-average matrices."""
    sys_df = macro_system(spark, root)
    m = fit_var(sys_df, p).filter(F.col("status") == "ok")
    last = sys_df.groupBy("region_code").agg(
        F.max_by(F.struct("growth", "inflation", "rate"), "qidx").alias("y0"),
        F.max("qidx").alias("qmax"),
        F.collect_list(F.when(F.col("pos") > F.col("run_len") - p,
                              F.struct("pos", "growth", "inflation", "rate"))).alias("tail"))
    j = m.join(last, "region_code")

    def rows(batches):
        n = len(VARS)
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                c, A = _coef_matrices(r["coef"], n, p, int(r["k"]))
                tail = sorted(r["tail"], key=lambda s: s["pos"])
                hist = [np.array([s["growth"], s["inflation"], s["rate"]], dtype=float) for s in tail]
                Sigma = np.asarray(r["resid_cov"]).reshape(n, n) / (int(r["n"]) - int(r["k"]))
                Phi = _ma_matrices(A, H)
                mse = np.zeros((n, n))
                for h in range(1, H + 1):
                    yh = c + sum(A[i] @ hist[-1 - i] for i in range(p))
                    hist.append(yh)
                    mse = mse + Phi[h - 1] @ Sigma @ Phi[h - 1].T
                    se = np.sqrt(np.diag(mse))
                    for i, v in enumerate(VARS):
                        out.append({"region_code": r["region_code"], "h": h, "variable": v,
                                    "qidx": int(r["qmax"]) + h, "mean": float(yh[i]), "se": float(se[i]),
                                    "lo_95": float(yh[i] - z * se[i]), "hi_95": float(yh[i] + z * se[i])})
            yield pd.DataFrame(out, columns=["region_code", "h", "variable", "qidx", "mean", "se", "lo_95", "hi_95"])

    f = j.mapInPandas(rows, "region_code string, h int, variable string, qidx long, mean double, se double, "
                            "lo_95 double, hi_95 double")
    return f.select("region_code", "h", "variable", period_start("qidx", F.lit("Q")).alias("ts"),
                    "mean", "se", "lo_95", "hi_95")


def var_portmanteau(spark: SparkSession, root: str, p: int = 2, nlags: int = 12) -> DataFrame:
    """Adjusted multivariate portmanteau test on VAR(p) residuals."""
    sys_df = _with_lags(macro_system(spark, root), VARS, p).filter(F.col("pos") > p)
    m = fit_var(macro_system(spark, root), p).filter(F.col("status") == "ok").select("region_code", "coef", "k")
    rows = sys_df.join(m, "region_code")
    n = len(VARS)
    xs = _lag_names(VARS, p)
    for i, v in enumerate(VARS):
        fit = F.col("coef")[i * F.col("k")]
        for j, x in enumerate(xs):
            fit = fit + F.col("coef")[i * F.col("k") + 1 + j] * F.col(x)
        rows = rows.withColumn(f"u_{v}", F.col(v) - fit)

    def fn(pdf):
        U = pdf[[f"u_{v}" for v in VARS]].to_numpy(float)
        T = len(U)
        C0 = U.T @ U / T
        C0i = np.linalg.inv(C0)
        stat = 0.0
        for j in range(1, nlags + 1):
            Cj = U[j:].T @ U[:-j] / T
            stat += np.trace(Cj.T @ C0i @ Cj @ C0i) / (T - j)
        stat *= T * T
        df = n * n * (nlags - p)
        return [{"region_code": pdf["region_code"].iloc[0], "nobs": T, "stat": float(stat), "df": df}]

    out = per_series(rows, R, "qidx", [f"u_{v}" for v in VARS], fn,
                     "region_code string, nobs bigint, stat double, df int")
    out = out.withColumn("p_value", chi2_pvalue(F.col("stat"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < 0.05)


def granger_causality(spark: SparkSession, root: str, p: int = 2) -> DataFrame:
    """Pairwise Granger F tests from unrestricted and restricted least squares per ordered pair."""
    sys_df = _with_lags(macro_system(spark, root), VARS, p).filter(F.col("pos") > p)
    pairs = [(c, e) for e in VARS for c in VARS if c != e]
    parts = []
    for cause, effect in pairs:
        parts.append(sys_df.select(
            "region_code", F.lit(cause).alias("cause"), F.lit(effect).alias("effect"), F.col(effect).alias("y"),
            *[F.col(f"{effect}_l{i}").alias(f"e{i}") for i in range(1, p + 1)],
            *[F.col(f"{cause}_l{i}").alias(f"c{i}") for i in range(1, p + 1)]))
    fan = parts[0]
    for q in parts[1:]:
        fan = fan.unionByName(q)
    keys = ["region_code", "cause", "effect"]
    eks = [f"e{i}" for i in range(1, p + 1)]
    cks = [f"c{i}" for i in range(1, p + 1)]
    u = ols(fan, keys, "y", eks + cks).select(*keys, F.col("rss").alias("rss_u"), F.col("n").alias("nobs"))
    r = ols(fan, keys, "y", eks).select(*keys, F.col("rss").alias("rss_r"))
    j = u.join(r, keys)
    dof = F.col("nobs") - 2 * p - 1
    f = ((F.col("rss_r") - F.col("rss_u")) / p) / (F.col("rss_u") / dof)
    return j.select(*keys, "nobs", f.alias("f")).withColumn("p_value", f_pvalue(F.col("f"), F.lit(p), dof))


def block_tests(cross: np.ndarray, means: np.ndarray, n: int, blocks: dict[str, list[int]]) -> dict[tuple[str, str], tuple[float, int] | None]:
    """F statistic and degrees of freedom of every block of regressors in every other variable's equation.

    ``cross`` holds the cross-products of centred columns: first one response per block, then all regressors; ``blocks`` gives each
    response's own regressors. Leaving a block out raises the residual sum of squares by a quadratic form of its coefficients, so no
    equation is fitted twice. None where coefficients aren't unique or nothing is left to explain.
    """
    ny, names = len(blocks), list(blocks)
    size = np.sqrt(np.diag(cross))
    flat = size <= 1e-9 * np.sqrt(n) * np.maximum(np.abs(means), 1e-9)
    dof = n - (len(cross) - ny) - 1
    none = {(cause, effect): None for effect in names for cause in names if cause != effect}
    if dof <= 0 or flat[ny:].any():
        return none
    scaled = cross[ny:, ny:] / np.outer(size[ny:], size[ny:])
    if not np.isfinite(scaled).all() or np.linalg.cond(scaled) > 1e12:
        return none
    inverse = np.linalg.inv(scaled)
    for i, effect in enumerate(names):
        if flat[i]:
            continue
        towards = cross[ny:, i] / size[ny:] / size[i]
        slopes = inverse @ towards
        rss = 1.0 - slopes @ towards
        for cause in names:
            own = [place - ny for place in blocks[cause]]
            if cause != effect and rss > 1e-12:
                lost = slopes[own] @ np.linalg.solve(inverse[np.ix_(own, own)], slopes[own])
                none[cause, effect] = float(max(lost, 0.0) / len(own) / (rss / dof)), dof
    return none


def system_granger_tests(spark: SparkSession, root: str, p: int = 2) -> DataFrame:
    """Whether the past of one variable helps to predict another in each region's whole VAR: six F tests from one aggregation."""
    rows = _with_lags(macro_system(spark, root), VARS, p).filter(F.col("pos") > p)
    columns = VARS + _lag_names(VARS, p)
    blocks = {name: [i for i, c in enumerate(columns) if c.startswith(f"{name}_l")] for name in VARS}

    def test(batches):
        for batch in batches:
            out = []
            for region, n, means, cross in batch.itertuples(index=False, name=None):
                found = block_tests(np.asarray(cross, dtype=float).reshape(len(columns), -1), np.asarray(means, dtype=float), n, blocks)
                out += [(region, cause, effect, n, *(f or (None, None))) for (cause, effect), f in found.items()]
            yield pd.DataFrame(out, columns=["region_code", "cause", "effect", "nobs", "f", "dof"]).astype({"f": float, "dof": float})

    tests = gram(rows, R, columns).mapInPandas(test, "region_code string, cause string, effect string, nobs bigint, f double, dof double")
    return (tests.withColumn("p_value", f_pvalue(F.col("f"), F.lit(p), F.col("dof"))).withColumn("reject", F.col("p_value") < 0.05)
            .drop("dof"))


def varx_oil_compare(spark: SparkSession, root: str, p: int = 2) -> DataFrame:
    """BIC of the VAR(p) with and without current and lagged oil price growth."""
    sys_df = _with_lags(macro_system(spark, root, with_oil=True), VARS + ["oil"], p).filter(F.col("pos") > p)
    n = len(VARS)
    out = []
    for name, extra in (("var", []), ("varx", ["oil", "oil_l1", "oil_l2"][: p + 1])):
        xs = _lag_names(VARS, p) + extra
        m = solve_gram(gram(sys_df, R, VARS + xs), R, n, True).filter(F.col("status") == "ok")
        out.append(m.select("region_code", F.lit(name).alias("model"), F.col("n").alias("nobs"), "k", "resid_cov"))
    both = out[0].unionByName(out[1])

    def bic(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                T = int(r["nobs"])
                E = np.asarray(r["resid_cov"]).reshape(n, n) / T
                K = n * int(r["k"])
                rows.append({"region_code": r["region_code"], "model": r["model"], "nobs": T,
                             "bic": float(np.linalg.slogdet(E)[1] + K * math.log(T) / T)})
            yield pd.DataFrame(rows, columns=["region_code", "model", "nobs", "bic"])

    return both.mapInPandas(bic, "region_code string, model string, nobs bigint, bic double")


# --------------------------------------------------------------------------
# Cointegration of the yield pair
# --------------------------------------------------------------------------

def yield_system(spark: SparkSession, root: str) -> DataFrame:
    p = panel(spark, root, concepts=["yield_10y", "bill_3m"])
    q = _quarterly_means(p, ["yield_10y", "bill_3m"])
    wide = q.groupBy("region_code", "quarter").agg(
        F.max(F.when(F.col("concept") == "yield_10y", F.col("v"))).alias("y10"),
        F.max(F.when(F.col("concept") == "bill_3m", F.col("v"))).alias("b3"))
    wide = wide.withColumn("qidx", period_index("quarter", F.lit("Q")))
    wide = wide.withColumn("_all", F.when(F.col("y10").isNotNull() & F.col("b3").isNotNull(), F.lit(1)))
    return longest_run(wide, "_all", keys=R, idx="qidx").drop("_all")


def _johansen_rows(spark, root, k: int = 7):
    ys = yield_system(spark, root)
    w = Window.partitionBy(*R).orderBy("qidx")
    for c in ("y10", "b3"):
        ys = ys.withColumn(f"d_{c}", F.col(c) - F.lag(c).over(w)).withColumn(f"{c}_l1", F.lag(c).over(w))
    for i in range(1, k + 1):
        for c in ("y10", "b3"):
            ys = ys.withColumn(f"d_{c}_l{i}", F.lag(f"d_{c}", i).over(w))
    return ys.filter(F.col("pos") > k + 1), ys


def _johansen_solve(n, means, cross, ny=2):
    m = len(means)
    C = np.asarray(cross, dtype=float).reshape(m, m)
    # column order: d_y10, d_b3, y10_l1, b3_l1, lagged differences
    Z = slice(4, m)
    def part(a, b):
        if m > 4:
            return C[a, b] - C[a, Z] @ np.linalg.solve(C[Z, Z], C[Z, b])
        return C[a, b]
    i0, i1 = slice(0, 2), slice(2, 4)
    S00, S01, S11 = part(i0, i0) / n, part(i0, i1) / n, part(i1, i1) / n
    M = np.linalg.solve(S11, S01.T @ np.linalg.solve(S00, S01))
    vals, vecs = np.linalg.eig(M)
    order = np.argsort(-vals.real)
    return vals.real[order], vecs.real[:, order]


def _johansen_models(spark, root, k=7):
    rows, _ = _johansen_rows(spark, root, k)
    cols = ["d_y10", "d_b3", "y10_l1", "b3_l1"] + [f"d_{c}_l{i}" for i in range(1, k + 1) for c in ("y10", "b3")]
    return gram(rows, R, cols)


def johansen_trace(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Johansen trace statistics (unrestricted constant) for the yield pair per region."""
    g = _johansen_models(spark, root, k)
    cv = [15.4943, 3.8415]

    def rows(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                T = int(r["n"])
                try:
                    lam, _ = _johansen_solve(T, r["means"], r["cross"])
                except np.linalg.LinAlgError:
                    continue
                if not all(0.0 <= x < 1.0 for x in lam):
                    continue  # a degenerate sample: no valid canonical correlations
                traces = [-T * sum(math.log(1 - x) for x in lam[rr:]) for rr in range(2)]
                rank = next((rr for rr in range(2) if traces[rr] <= cv[rr]), 2)
                for rr in range(2):
                    out.append({"region_code": r["region_code"], "r": rr, "nobs": T, "eigenvalue": float(lam[rr]),
                                "trace": float(traces[rr]), "cv_5": cv[rr], "rank": rank})
            yield pd.DataFrame(out, columns=["region_code", "r", "nobs", "eigenvalue", "trace", "cv_5", "rank"])

    return g.mapInPandas(rows, "region_code string, r int, nobs bigint, eigenvalue double, trace double, "
                               "cv_5 double, rank int")


def equilibrium_error(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Cointegrating vector normalized on the long rate, and z = y10 + beta_short * b3 per quarter."""
    g = _johansen_models(spark, root, k)

    def rows(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                try:
                    _, vecs = _johansen_solve(int(r["n"]), r["means"], r["cross"])
                except np.linalg.LinAlgError:
                    continue  # a rate that never changes has no cointegrating vector
                b = vecs[:, 0]
                out.append({"region_code": r["region_code"], "beta_short": float(b[1] / b[0])})
            yield pd.DataFrame(out, columns=["region_code", "beta_short"])

    beta = g.mapInPandas(rows, "region_code string, beta_short double")
    ys = yield_system(spark, root)
    return ys.join(beta, R).select("region_code", F.col("quarter").alias("ts"), "beta_short",
                                   (F.col("y10") + F.col("beta_short") * F.col("b3")).alias("z"))


# --------------------------------------------------------------------------
# Bootstrap bands, the full VAR workflow, and the error-correction model
# --------------------------------------------------------------------------

def _system_arrays(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators.model_search import series_arrays
    return series_arrays(macro_system(spark, root), R, "qidx", VARS)


def replicate_rows(region: str, irfs: np.ndarray, variables: list[str]) -> pd.DataFrame:
    """Long rows of responses by replicate, horizon, response and shock: few enough to leave the task before the next are drawn."""
    _, h, i, j = (place.ravel() for place in np.indices(irfs.shape))
    names = np.array(variables, dtype=object)
    return pd.DataFrame({"region_code": region, "h": h, "response": names[i], "shock": names[j], "value": irfs.ravel()})


def _bootstrap_rows(arrays: DataFrame, reps: int, chunks: int, H: int, p_col: str | None, p: int) -> DataFrame:
    """Replicate IRFs: one row per (region, chunk) fitted in parallel, exploded to long rows."""
    from tidemark.functions import var as V
    from tidemark.operators.series_map import spread
    per = -(-reps // chunks)
    staged = arrays.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    staged = spread(staged, [*R, "chunk"])

    def run(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(getattr(r, v), dtype=float) for v in VARS])
                lag = int(getattr(r, p_col)) if p_col else p
                n_here = min(per, reps - r.chunk * per)
                if n_here <= 0 or len(Y) < lag + 10:
                    continue
                seed = zlib.crc32(f"{r.region_code}:{int(r.chunk)}".encode())
                yield replicate_rows(r.region_code, V.bootstrap_irfs(Y, lag, H, n_here, seed), VARS)

    return staged.mapInPandas(run, "region_code string, h int, response string, shock string, value double")


#: Regions whose fitted responses leave a task together: a task holds no more of them, however many regions it has.
POINT_REGIONS = 100


def _point_irfs(arrays: DataFrame, H: int, p_col: str | None, p: int) -> DataFrame:
    from tidemark.functions import var as V

    def run(batches):
        for pdf in (batch.iloc[low:low + POINT_REGIONS] for batch in batches for low in range(0, len(batch), POINT_REGIONS)):
            out = []
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(getattr(r, v), dtype=float) for v in VARS])
                lag = int(getattr(r, p_col)) if p_col else p
                if len(Y) < lag + 10:
                    continue
                _, A, Sig, _ = V.var_ols(Y, lag)
                try:
                    irf = V.orth_irf(A, Sig, H)
                except np.linalg.LinAlgError:
                    continue  # residual covariance not positive definite: too few rows for this lag order
                for h in range(H + 1):
                    for i, resp in enumerate(VARS):
                        for j, shock in enumerate(VARS):
                            out.append((r.region_code, lag, h, resp, shock, float(irf[h, i, j])))
            yield pd.DataFrame(out, columns=["region_code", "p", "h", "response", "shock", "irf"])

    return arrays.mapInPandas(run, "region_code string, p int, h int, response string, shock string, irf double")


def _bands(point: DataFrame, boot: DataFrame) -> DataFrame:
    keys = [*R, "h", "response", "shock"]
    # Replicates whose refit failed are NaN.
    q = boot.filter(~F.isnan("value")).groupBy(*keys).agg(F.percentile("value", F.array(F.lit(0.16), F.lit(0.84))).alias("_q"),
                                F.count("value").alias("reps"))
    return point.join(q, keys).select(*keys, "p", "irf", F.col("_q")[0].alias("lo_16"),
                                      F.col("_q")[1].alias("hi_84"), "reps")


def var_irf_bands(spark: SparkSession, root: str, p: int = 2, H: int = 20, reps: int = 500,
                  chunks: int = 10) -> DataFrame:
    """Residual-bootstrap 16/84% bands of each region's orthogonalized VAR(2) responses.

    Replicates are fanned out as (region, chunk) rows so they run in
    parallel; the percentiles are exact aggregates over the replicates of
    each (region, horizon, response, shock), a group bounded by ``reps``.
    """
    arrays = _system_arrays(spark, root)
    return _bands(_point_irfs(arrays, H, None, p), _bootstrap_rows(arrays, reps, chunks, H, None, p))


def macro_var_analysis(spark: SparkSession, root: str, max_p: int = 8, H: int = 20, reps: int = 500,
                       chunks: int = 10) -> DataFrame:
    """Per region: lag order by BIC (1..8, common sample), VAR fit, orthogonalized responses and bootstrap bands."""
    from tidemark.functions import var as V
    arrays = _system_arrays(spark, root)

    def choose(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(getattr(r, v), dtype=float) for v in VARS])
                if len(Y) < max_p + 20:
                    continue
                bics = [V.var_bic(Y, lag, max_p) for lag in range(1, max_p + 1)]
                bics = [b if np.isfinite(b) else np.inf for b in bics]
                out.append((r.region_code, int(np.argmin(bics)) + 1))
            yield pd.DataFrame(out, columns=["region_code", "p_bic"])

    chosen = arrays.mapInPandas(choose, "region_code string, p_bic int")
    arrays = arrays.join(chosen, R)
    return _bands(_point_irfs(arrays, H, "p_bic", 0), _bootstrap_rows(arrays, reps, chunks, H, "p_bic", 0))


def vecm_fit_forecast(spark: SparkSession, root: str, k: int = 7, h: int = 40) -> DataFrame:
    """Rank-one VECM of the quarterly yield pair per region: beta, adjustment speeds and level forecasts."""
    from tidemark.functions import var as V
    from tidemark.operators.model_search import series_arrays
    arrays = series_arrays(yield_system(spark, root), R, "qidx", ["quarter", "y10", "b3"])

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(r.y10, dtype=float), np.asarray(r.b3, dtype=float)])
                if len(Y) < k + 20 or not V.varies(Y):
                    continue
                fit = V.vecm_fit(Y, k)
                fc = V.vecm_forecast(Y, fit, h)
                last = pd.Timestamp(r.quarter[-1])
                g1 = fit["gammas"][0]
                for j in range(h):
                    out.append((r.region_code, j + 1, (last + pd.DateOffset(months=3 * (j + 1))).date(),
                                float(fc[j, 0]), float(fc[j, 1]), float(fit["beta"][1]), float(fit["alpha"][0]),
                                float(fit["alpha"][1]), float(g1[0, 0]), float(g1[0, 1]), float(g1[1, 0]),
                                float(g1[1, 1]), int(fit["nobs"])))
            yield pd.DataFrame(out, columns=["region_code", "h", "ts", "y10", "b3", "beta_short", "alpha_long",
                                             "alpha_short", "gamma1_ll", "gamma1_ls", "gamma1_sl", "gamma1_ss",
                                             "nobs"])

    return arrays.mapInPandas(run, "region_code string, h int, ts date, y10 double, b3 double, beta_short double, "
                                   "alpha_long double, alpha_short double, gamma1_ll double, gamma1_ls double, "
                                   "gamma1_sl double, gamma1_ss double, nobs int")


# --------------------------------------------------------------------------
# Mixed-frequency nowcast
# --------------------------------------------------------------------------

def common_factor(monthly: pd.DataFrame) -> pd.Series | None:
    """The first principal component of two standardized indicators, for every month that has either.

    A missing indicator is replaced by what the other one lets expect, so the latest months count before both are
    released. None if an indicator never changes.
    """
    a, b = monthly.columns
    z = (monthly - monthly.mean()) / monthly.std(ddof=1)
    both = z.dropna()
    if not (monthly.max() > monthly.min()).all() or len(both) < 3:
        return None
    cov = np.cov(both.to_numpy().T)
    vecs = np.linalg.eigh(cov)[1]
    load = vecs[:, -1] * (1 if vecs[0, -1] >= 0 else -1)  # sign: a rising first indicator raises the factor
    full = pd.DataFrame({a: z[a].fillna(z[b] * cov[0, 1] / cov[1, 1]), b: z[b].fillna(z[a] * cov[0, 1] / cov[0, 0])}).dropna()
    return full @ load


def gdp_nowcast(spark: SparkSession, root: str, min_quarters: int = 20) -> DataFrame:
    """Monthly nowcast of quarterly GDP growth per region from a one-factor mixed-frequency model.

    The monthly factor is the first principal component of standardized
    industrial-production growth and unemployment changes; months for which
    only one of them is released have a factor too. GDP growth
    (400 dln, quarterly) is regressed on the quarterly average of the factor
    over complete quarters; in each month the current quarter is nowcast
    from the average of the factor over the months observed so far in it.
    One grouped map per region; the monthly and quarterly series of a region
    are bounded by its calendar.
    """
    p = panel(spark, root, concepts=["indprod", "unemployment", "gdp_real"])
    w = Window.partitionBy("series_id").orderBy("pidx")
    adj = F.lag("pidx").over(w) == F.col("pidx") - 1
    ind = F.when(adj & (F.col("value") > 0) & (F.lag("value").over(w) > 0),
                 100.0 * (F.log("value") - F.log(F.lag("value").over(w))))
    ch = F.when(adj, F.col("value") - F.lag("value").over(w))
    gr = F.when(adj & (F.col("value") > 0) & (F.lag("value").over(w) > 0),
                400.0 * (F.log("value") - F.log(F.lag("value").over(w))))
    x = p.withColumn("x", F.when(F.col("concept") == "indprod", ind)
                     .when(F.col("concept") == "unemployment", ch).otherwise(gr))
    rows = x.filter(F.col("x").isNotNull()).select("region_code", "concept", "ts", "x")

    def fn(pdf):
        reg = pdf["region_code"].iloc[0]
        wide = pdf.pivot_table(index="ts", columns="concept", values="x", aggfunc="first")
        if not {"indprod", "unemployment", "gdp_real"} <= set(wide.columns):
            return []
        monthly = wide[["indprod", "unemployment"]]
        if len(monthly.dropna()) < 3 * min_quarters:
            return []
        f = common_factor(monthly)
        if f is None:
            return []
        f.index = pd.to_datetime(f.index)
        q = f.groupby(f.index.to_period("Q"))
        fq = q.mean()[q.count() == 3]
        g = wide["gdp_real"].dropna()
        g.index = pd.to_datetime(g.index).to_period("Q")
        both = pd.concat([fq.rename("f"), g.rename("g")], axis=1).dropna()
        if len(both) < min_quarters:
            return []
        X = np.column_stack([np.ones(len(both)), both["f"].to_numpy()])
        b, *_ = np.linalg.lstsq(X, both["g"].to_numpy(), rcond=None)
        out = []
        for quarter, grp in q:
            running = grp.expanding().mean()
            actual = g.get(quarter, np.nan)
            for k, (ts, fv, avg) in enumerate(zip(grp.index, grp.to_numpy(), running.to_numpy())):
                out.append({"region_code": reg, "ts": ts.date(), "quarter": quarter.start_time.date(),
                            "months_in": k + 1, "factor": float(fv), "nowcast": float(b[0] + b[1] * avg),
                            "actual": None if pd.isna(actual) else float(actual),
                            "intercept": float(b[0]), "slope": float(b[1])})
        return out

    return per_series(rows, ["region_code"], "ts", ["concept", "x"], fn,
                      "region_code string, ts date, quarter date, months_in int, factor double, nowcast double, "
                      "actual double, intercept double, slope double")


def vecm_impulse_responses(spark: SparkSession, root: str, k: int = 7, periods: int = 40) -> DataFrame:
    """Non-orthogonalized level responses of the yield pair to a unit shock, from each region's rank-one VECM.

    The VECM is rewritten as a VAR in levels; with a unit root its responses settle at a permanent
    level instead of decaying.
    """
    from tidemark.functions import var as V
    from tidemark.operators.model_search import series_arrays
    arrays = series_arrays(yield_system(spark, root), R, "qidx", ["y10", "b3"])
    names = ["y10", "b3"]

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(r.y10, dtype=float), np.asarray(r.b3, dtype=float)])
                if len(Y) < k + 20 or not V.varies(Y):
                    continue
                irf = V.vecm_irf(V.vecm_fit(Y, k), periods)
                for h in range(periods + 1):
                    for i, resp in enumerate(names):
                        for j, shock in enumerate(names):
                            out.append((r.region_code, h, resp, shock, float(irf[h, i, j])))
            yield pd.DataFrame(out, columns=["region_code", "h", "response", "shock", "value"])

    return arrays.mapInPandas(run, "region_code string, h int, response string, shock string, value double")


def var_lr_lag_test(spark: SparkSession, root: str, max_p: int = 8) -> DataFrame:
    """Sequential likelihood-ratio tests of VAR(p) against VAR(p - 1), from max_p down, per region.

    Each test compares the two orders on their common sample; the statistic is small-sample corrected
    and compared with chi-square(n^2).
    """
    from tidemark.functions import var as V
    arrays = _system_arrays(spark, root)

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(getattr(r, v), dtype=float) for v in VARS])
                if len(Y) < max_p + 20:
                    continue
                for p in range(max_p, 0, -1):
                    if p == 1:
                        continue
                    t = V.var_lr_test(Y, p - 1, p)
                    out.append((r.region_code, p, float(t["statistic"]), int(t["df"]), int(t["nobs"])))
            yield pd.DataFrame(out, columns=["region_code", "p", "lr", "df", "nobs"])

    tests = arrays.mapInPandas(run, "region_code string, p int, lr double, df int, nobs int")
    return tests.withColumn("p_value", chi2_pvalue(F.col("lr"), F.col("df")))


def vecm_irf_bands(spark: SparkSession, root: str, k: int = 7, periods: int = 40, reps: int = 200,
                   chunks: int = 10) -> DataFrame:
    """2.5 and 97.5 percent residual-bootstrap bands around each region's VECM level responses.

    Replicates are fanned out as (region, chunk) rows; the percentiles are exact aggregates over the
    replicates of each (region, horizon, response, shock).
    """
    from tidemark.functions import var as V
    from tidemark.operators.model_search import series_arrays
    from tidemark.operators.series_map import spread
    arrays = series_arrays(yield_system(spark, root), R, "qidx", ["y10", "b3"])
    names = ["y10", "b3"]
    per = -(-reps // chunks)
    staged = spread(arrays.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")),
                    [*R, "chunk"])

    def run(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(r.y10, dtype=float), np.asarray(r.b3, dtype=float)])
                n_here = min(per, reps - r.chunk * per)
                if n_here <= 0 or len(Y) < k + 20 or not V.varies(Y):
                    continue
                seed = zlib.crc32(f"vecm:{r.region_code}:{int(r.chunk)}".encode())
                yield replicate_rows(r.region_code, V.bootstrap_vecm_irfs(Y, k, periods, n_here, seed), names)

    boot = staged.mapInPandas(run, "region_code string, h int, response string, shock string, value double")
    keys = [*R, "h", "response", "shock"]
    q = boot.filter(~F.isnan("value")).groupBy(*keys).agg(
        F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("_q"), F.count("value").alias("reps"))
    point = vecm_impulse_responses(spark, root, k, periods).withColumnRenamed("value", "irf")
    return point.join(q, keys).select(*keys, "irf", F.col("_q")[0].alias("lo_2_5"), F.col("_q")[1].alias("hi_97_5"),
                                      "reps")


def var_select_white(spark: SparkSession, root: str, max_p: int = 6, nlags: int = 12,
                     level: float = 0.05) -> DataFrame:
    """Lag order per region: the BIC choice, raised one lag at a time until the residuals pass the
    adjusted portmanteau test at ``level`` (else the maximum order)."""
    from tidemark.functions import var as V
    from tidemark.functions.distributions import chi2_sf
    arrays = _system_arrays(spark, root)

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(getattr(r, v), dtype=float) for v in VARS])
                if len(Y) < max_p + nlags + 10:
                    continue
                bics = [V.var_bic(Y, lag, max_p) for lag in range(1, max_p + 1)]
                p_bic = int(np.nanargmin([b if np.isfinite(b) else np.inf for b in bics])) + 1
                chosen, test = max_p, None
                for lag in range(p_bic, max_p + 1):
                    _, _, _, E = V.var_ols(Y, lag)
                    try:
                        test = V.portmanteau(E, nlags, lag)
                    except np.linalg.LinAlgError:
                        continue
                    test["p_value"] = chi2_sf(test["statistic"], test["df"])
                    if test["p_value"] >= level:
                        chosen = lag
                        break
                if test is None:
                    continue
                out.append((r.region_code, p_bic, chosen, test["statistic"], int(test["df"]), test["p_value"]))
            yield pd.DataFrame(out, columns=["region_code", "p_bic", "p_white", "stat", "df", "p_value"])

    return arrays.mapInPandas(run, "region_code string, p_bic int, p_white int, stat double, df int, "
                                   "p_value double")


def vecm_residuals(spark: SparkSession, root: str, k: int = 7) -> DataFrame:
    """Per region and quarter: the rank-one VECM's fitted changes of the yield pair, its residuals and the
    equilibrium error beta'y(t-1) that drives the adjustment."""
    from tidemark.functions import var as V
    from tidemark.operators.model_search import series_arrays
    arrays = series_arrays(yield_system(spark, root), R, "qidx", ["quarter", "y10", "b3"])

    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                Y = np.column_stack([np.asarray(r.y10, dtype=float), np.asarray(r.b3, dtype=float)])
                if len(Y) < k + 20 or not V.varies(Y):
                    continue
                fit = V.vecm_fit(Y, k)
                dY = np.diff(Y, axis=0)
                for t in range(k, len(dY)):
                    ect = float(Y[t] @ fit["beta"])
                    d = fit["c"] + fit["alpha"] * ect
                    for j in range(1, k + 1):
                        d = d + fit["gammas"][j - 1] @ dY[t - j]
                    e = dY[t] - d
                    out.append((r.region_code, r.quarter[t + 1], ect, float(d[0]), float(d[1]), float(e[0]),
                                float(e[1])))
            yield pd.DataFrame(out, columns=["region_code", "ts", "ect_lag", "fitted_d_y10", "fitted_d_b3",
                                             "resid_y10", "resid_b3"])

    return arrays.mapInPandas(run, "region_code string, ts date, ect_lag double, fitted_d_y10 double, "
                                   "fitted_d_b3 double, resid_y10 double, resid_b3 double")
