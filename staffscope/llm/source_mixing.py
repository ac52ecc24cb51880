"""Mix the sources of a corpus to target weights by Poisson replication.

Every source has a mean repetition rate: its target share of the corpus over its
present share. Each document draws its number of copies from the Poisson
distribution with that mean, by inverting the distribution at a number in [0, 1)
hashed from the document and a seed. Copies are then shuffled over the whole
corpus. Every draw depends on its own document alone, so runs repeat exactly and
no source has to be gathered anywhere, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.sources.scratch import stored

# The distribution function of a Poisson variable at 0, 1, 2, ..., far enough that the rest is below 2^-53.
DISTRIBUTION = """
aggregate(
  sequence(1, cast(ceil(rate + 12 * sqrt(rate) + 40) as int)),
  named_struct('log_p', -rate, 'below', array(exp(-rate))),
  (seen, i) -> named_struct(
    'log_p', seen.log_p + ln(rate) - ln(i),
    'below', concat(seen.below, array(element_at(seen.below, -1) + exp(seen.log_p + ln(rate) - ln(i))))),
  seen -> seen.below)
"""


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5) -> DataFrame:
    """(source, rate) for every source, null included.

    A source's size is the bytes of its texts and one for each document. Its
    weight comes from ``weights`` (0 for a source not named there), or is its
    size to the power ``flatten``: 1 keeps the present mixture, 0 makes all
    sources equal. Rates keep the expected size of the corpus.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(flatten))
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source") == source, F.lit(float(value))).otherwise(weight)
    sizes = stored(sizes.withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if total.size and not total.weight:
        raise ValueError("no source of the corpus has a positive weight")
    return sizes.select("source", (F.col("weight") / F.lit(total.weight) * F.lit(total.size) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, seed: int = 1) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as it was drawn, in random order.

    A row may be drawn no time at all. Rows without a source form a source of
    their own; null and empty texts are drawn like others. Rows that repeat both
    doc_id and text draw the same number. Further columns come along unchanged.
    """
    rates = stored(repetition_rates(docs, weights, flatten)
                   .where("rate > 0").select("source", F.expr(DISTRIBUTION).alias("below")), "source-rates")
    identity = [F.col("doc_id"), F.col("text")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("source").alias("of"),
                       F.xxhash64(F.lit(seed), *identity).alias("draw"))
    point = F.shiftrightunsigned("draw", 11) / F.lit(float(2**53))
    drawn = rows.join(rates, F.col("of").eqNullSafe(F.col("source"))).withColumn(
        "copies", F.size(F.filter("below", lambda p: p <= point)))
    copies = drawn.where("copies > 0").select("row", "draw", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    # A random key both deals the copies to partitions and orders each partition.
    return (copies.select("row", F.xxhash64("draw", "copy").alias("place"))
            .repartition("place").sortWithinPartitions("place").select("row.*"))
