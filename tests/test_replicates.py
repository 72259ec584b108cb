import numpy as np
import pandas as pd

from tidemark.plans import system_jobs


def test_every_chunk_of_replicates_leaves_the_task_alone(spark, monkeypatch):
    """Regions fitted in one task must not pile up their replicates in it."""
    caught = {}
    monkeypatch.setattr(type(spark.range(0)), "mapInPandas", lambda self, fn, schema: caught.setdefault("fn", fn))
    arrays = spark.createDataFrame([("A", [1], [1.0], [1.0], [1.0])], "region_code string, qidx array<int>, growth array<double>, inflation array<double>, rate array<double>")
    system_jobs._bootstrap_rows(arrays, reps=4, chunks=2, H=3, p_col=None, p=1)
    rng = np.random.default_rng(0)
    batch = pd.DataFrame([{"region_code": r, "chunk": c, **{v: rng.normal(size=60) for v in system_jobs.VARS}} for r in "AB" for c in (0, 1)])
    frames = list(caught["fn"]([batch]))
    assert [len(f) for f in frames] == [2 * 4 * 9] * 4


def test_fitted_responses_leave_the_task_in_small_lots(spark, monkeypatch):
    """However many regions a task has, it must not hold the responses of all."""
    caught = {}
    monkeypatch.setattr(type(spark.range(0)), "mapInPandas", lambda self, fn, schema: caught.setdefault("fn", fn))
    system_jobs._point_irfs(spark.range(0), H=3, p_col=None, p=1)
    rng = np.random.default_rng(0)
    batch = pd.DataFrame([{"region_code": str(r), **{v: rng.normal(size=40) for v in system_jobs.VARS}} for r in range(250)])
    frames = list(caught["fn"](iter([batch])))
    assert [len(f) for f in frames] == [100 * 4 * 9, 100 * 4 * 9, 50 * 4 * 9]
    assert list(pd.concat(frames)["region_code"].unique()) == list(batch["region_code"])


def test_replicate_rows_follow_the_array():
    irfs = np.arange(2 * 3 * 4.0).reshape(2, 3, 2, 2)
    rows = system_jobs.replicate_rows("A", irfs, ["x", "y"])
    want = [("A", h, a, b, irfs[k, h, i, j]) for k in range(2) for h in range(3) for i, a in enumerate("xy") for j, b in enumerate("xy")]
    assert list(rows.itertuples(index=False, name=None)) == want
