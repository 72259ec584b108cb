"""Document quality from a sparse ensemble of rules.

A random forest over text statistics proposes rules: every path from a root to a node is a conjunction of
thresholds. A lasso-penalized logistic regression keeps the few that matter, and those become one column expression.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach, checkpoint_dir

from .sampling import bounded_sample, in_fold
from .statistics import RATIOS, text_counts, text_ratios

_NODE = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", re.MULTILINE)


def tree_rules(description: str, features: list[str]) -> list[str]:
    """Every path of every tree in a forest's text form, as SQL conditions without repeats."""
    rules: dict[str, None] = {}
    path: list[tuple[int, str]] = []
    for indent, feature, sign, value in _NODE.findall(description):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), f"{features[int(feature)]} {sign} {float(value)!r}D"))
        rules[" and ".join(condition for _, condition in path)] = None
    return list(rules)


def fit_rules(rows: DataFrame, features: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.002,
              seed: int = 3) -> tuple[float, dict[str, float]]:
    """Intercept and weighted rules for ``label`` (0 or 1) over the feature columns."""
    rows = rows.withColumn("label", F.col("label").cast("double"))
    assembled = VectorAssembler(inputCols=features, outputCol="stats").transform(rows)
    forest = RandomForestClassifier(featuresCol="stats", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(assembled)
    rules = tree_rules(forest.toDebugString, features)
    if not rules:
        return 0.0, {}
    held = rows.select("label", array_to_vector(F.array(*(F.expr(r).cast("double") for r in rules))).alias("rules"))
    model = LogisticRegression(featuresCol="rules", labelCol="label", regParam=penalty, elasticNetParam=1.0, maxIter=60,
                               standardization=False).fit(held)
    kept = {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if abs(w) > 1e-6}
    return float(model.intercept), kept


def rule_score(intercept: float, rules: dict[str, float]) -> Column:
    """The ensemble as one column between 0 and 1."""
    total = F.lit(intercept)
    for rule, weight in rules.items():
        total = total + F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, per_label: int = 20000) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; null labels are left out, and about ``per_label`` rows of each label are used.
    Empty and null texts get the score of their all-zero statistics. If the labels hold fewer than two classes, the
    score is the share of ones among them (0.5 without labels).
    """
    attach(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    stats = text_ratios(text_counts(docs)).select("doc_id", *RATIOS).checkpoint()
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").alias("label")).distinct()
    rows = bounded_sample(stats.join(known, "doc_id"), "label", per_label, keys=("doc_id", *RATIOS)).checkpoint()
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        score = F.lit(float(next(iter(seen), 0.5)))
    else:
        score = rule_score(*fit_rules(rows, list(RATIOS)))
    return (stats.select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = in_fold(5, 0)
    return score_quality(docs, labels.where(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
