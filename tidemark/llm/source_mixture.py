"""Mixing sources to target weights by capped water-filling, then whole and fractional repetitions of documents.

Everything is built from DataFrame functions. Documents are read once; what follows works on one narrow row per
document and on one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of a source's seeded order; only the slice in which the mix ends is put in order.
SLICES = 4096


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Weigh sources by code point order, null last, repeating the given weights."""
    order = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return sources.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target``: the size each source contributes to a mix of ``share`` times the size of all sources.

    Targets are proportional to ``weight``, but stop at ``max_epochs`` times ``source_size``; what a source can't
    take goes to the others by weight, until none is above its limit. Sources reach their limit in the order of limit
    over weight, so one pass in that order finds the level at which all others stay. If all limits together are below
    the wanted size, every source gives its limit. The input has one row per source.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    sized = (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
             .withColumn("fills_at", F.col("cap") / F.col("weight")))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sized.withColumn("level", left / weight).withColumn("place", F.row_number().over(order))
    # The level of the first source that isn't filled holds for all sources from there on.
    common = F.min_by("level", F.when(F.col("fills_at") > F.col("level"), F.col("place"))).over(everything)
    return (level.withColumn("target", F.least("cap", F.coalesce(common * F.col("weight"), F.col("cap"))))
            .select("source", "weight", "source_size", "target"))


def row_key() -> Column:
    """One value for a row's id and text, which a join can use where ids repeat or are missing."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``doc_id, source, size, source_size, target, taken`` and ``row_key``, a hash of id and text, one row per
    input row. Each source is repeated as often as its target holds it whole; the rest is taken in a seeded order of
    its documents until the target is reached, the last of them in part. The order depends on ``doc_id`` and ``seed``
    alone, so reruns agree; documents with the same id count as one unit in it. A null text has size 0 and gives
    nothing; null is a source like any other.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), row_key().alias("row_key"))
    checkpoint_dir(docs.sparkSession)
    sized = sized.checkpoint()
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = sized.withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES)))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = water_fill(cycled_weights(sources, weights), share, max_epochs)
    targets = (targets.withColumn("epochs", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + 1e-12))
               .withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")))

    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    earlier = Window.partitionBy("s.source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    plan = (slices.alias("s").join(targets.alias("t"), same("s", "t"))
            .select("s.source", "slice", "slice_size", "weight", "source_size", "target", "epochs", "rest",
                    F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start")))

    row = (sized.alias("d").join(plan.alias("p"), same("d", "p") & (F.col("d.slice") == F.col("p.slice")))
           .select("doc_id", "row_key", "d.source", "size", "order", "d.slice", "source_size", "target", "epochs", "slice_size",
                   (F.col("rest") - F.col("slice_start")).alias("room")))
    cut = (F.col("room") > 0) & (F.col("room") < F.col("slice_size"))
    whole = row.where(~cut).withColumn("part", F.when(F.col("room") > 0, F.col("size")).otherwise(F.lit(0)))
    inside = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    last = row.where(cut).withColumn("part", F.greatest(F.lit(0), F.least(
        "size", F.col("room") - F.coalesce(F.sum("size").over(inside), F.lit(0)))))
    return (whole.unionByName(last)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"), "row_key"))


def _first_words(text: Column, words: Column) -> Column:
    """A text up to the end of its ``words``-th word, white space as it stands."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, words.cast("int")), "")


def repeat_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, the last copy cut after the last word taken.

    Columns are those of ``docs``. Documents of which nothing is taken are left out. Ids may repeat or be
    null: rows are matched by id and text, and those that repeat both are matched one by one.
    """
    taken = (mixture.withColumn("__rows", F.count("*").over(Window.partitionBy("row_key")))
             .select("row_key", "source", "__rows", F.col("size").alias("__size"), F.col("taken").alias("__taken")))
    copies = F.sequence(F.lit(1), F.ceil(F.col("__taken") / F.col("__size")).cast("int"))
    left = F.col("__taken") - (F.col("__copy") - 1) * F.col("__size")
    text = F.when(left >= F.col("__size"), F.col("text")).otherwise(_first_words(F.col("text"), left))
    keyed = docs.withColumn("__key", row_key())
    once = keyed.join(taken.where("__rows = 1 and __taken > 0").drop("source"), F.col("__key") == F.col("row_key"))
    # Rows seldom repeat, so only those that do are numbered.
    repeated = taken.where("__rows > 1")
    number = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("source"))
    again = (keyed.join(repeated.select("row_key").distinct(), F.col("__key") == F.col("row_key"), "left_semi").withColumn("__own", number("__key"))
             .join(repeated.withColumn("__number", number("row_key")).drop("source"),
                   (F.col("__key") == F.col("row_key")) & (F.col("__own") == F.col("__number")))
             .where("__taken > 0").drop("__own", "__number"))
    mixed = (once.unionByName(again)
             .withColumn("__copy", F.explode(copies)).withColumn("text", text))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to weights 5, 2, 1 by source, at 1.5 times their size and two epochs at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs, [5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken")
