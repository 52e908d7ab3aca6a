"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the output. Its mean repetition rate is that share over
the source's own share of the input. Every document draws its number of copies from a
Poisson distribution with that mean, by inverting the distribution at a number hashed from
the document and the seed; the copies are then shuffled across the whole output.

The draw depends on the document alone, so a rerun or a retried task gives the same output.
Everything is a built-in column function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spcflow.llm.worker import spare_names
from spcflow.session import materialize

# Sources share the output in proportion to their size to this power: 1 keeps the input's
# shares, 0 makes all sources equal.
TEMPERATURE = 0.7
# Means above this are drawn as sums of equal parts, which keeps the inversion short and exact.
LONGEST_DRAW = 8.0
MOST_PER_DRAW = 60  # the chance to exceed it at LONGEST_DRAW is below 1e-30


def uniform(*keys: Column | str) -> Column:
    """A number in (0, 1) that depends on the keys alone."""
    return (F.xxhash64(*keys).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)


def repetition_rates(documents: DataFrame, targets: dict[str, float] | None = None,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """Per source: rate (mean copies of a document), draws and cdf (chances of at most 0, 1, ...
    copies in one draw). ``targets`` gives weights by source; sources it does not name get none.
    Sizes are in characters; the output is about as large as the input. A NULL source is one
    source, and a source without any text has rate 1."""
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    wanted = F.pow("size", F.lit(temperature)) if targets is None else F.coalesce(
        F.create_map(*[F.lit(x) for k, v in targets.items() for x in (k, float(v))])[F.col("source")], F.lit(0.0))
    weighed = materialize(sizes.withColumn("wanted", wanted), "source-sizes")
    totals = weighed.agg(F.sum("size").alias("all_size"), F.sum("wanted").alias("all_wanted"))
    rate = F.when(F.col("size") > 0, F.col("wanted") / F.col("all_wanted") * F.col("all_size") / F.col("size")).otherwise(1.0)
    mean = F.col("rate") / F.col("draws")
    # Terms of the distribution one after the other: chance(k) = chance(k - 1) * mean / k.
    cdf = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_PER_DRAW)),
                      F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums")),
                      lambda acc, k: F.struct((acc["term"] * mean / k).alias("term"), F.concat(acc["sums"], F.array(
                          F.element_at(acc["sums"], -1) + acc["term"] * mean / k)).alias("sums")))["sums"]
    one = F.lit(1).alias("one")
    rates = weighed.withColumn("one", one).join(totals.withColumn("one", one), "one").select("source", rate.alias("rate")) \
        .withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LONGEST_DRAW).cast("int")))
    return rates.withColumn("cdf", cdf)


def mix_sources(documents: DataFrame, targets: dict[str, float] | None = None, temperature: float = TEMPERATURE,
                seed: int = 0) -> DataFrame:
    """The documents repeated by their source's rate, in random order, with the number of the
    copy in ``copy`` (from 1; a column of that name is replaced). Equal rows with equal ids
    are repeated equally often."""
    columns = [c for c in documents.columns if c != "copy"]
    of_source, draws, cdf, identity, n, place = spare_names(documents, "of_source", "draws", "cdf", "identity", "n", "place")
    # A written table has a known size: Spark broadcasts it if it is small and joins by key otherwise.
    rates = materialize(repetition_rates(documents, targets, temperature), "rates") \
        .select(F.col("source").alias(of_source), F.col("draws").alias(draws), F.col("cdf").alias(cdf))
    drawn = F.aggregate(F.sequence(F.lit(1), F.col(draws)), F.lit(0), lambda total, draw: total + F.size(
        F.filter(cdf, lambda chance: chance < uniform(F.col(identity), draw))))
    copies = documents.select(*columns).join(rates, F.col("source").eqNullSafe(F.col(of_source))) \
        .withColumn(identity, F.xxhash64(F.lit(seed), "doc_id", "text")).withColumn(n, drawn).where(F.col(n) > 0) \
        .select(*columns, identity, F.explode(F.sequence(F.lit(1), F.col(n))).alias("copy"))
    return copies.withColumn(place, F.xxhash64(identity, "copy", F.lit("place"))) \
        .repartition(place).sortWithinPartitions(place).drop(place, identity)


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
