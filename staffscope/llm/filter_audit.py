"""How quality filters interact: what each removes in every order they could run in.

A document fails a set of filters, and in any order the first of these that comes up
removes it. Orders are ranked as in a dictionary, which is the number that their Lehmer
code spells. All orders with the same beginning then lie side by side, so the orders in
which a given set is removed at a given step are a few intervals of ranks. Documents are
first counted by the set that they fail. Each set's count is added where its intervals
begin and taken off where they end, and one running sum over the ranks gives every
order's totals, without applying any order to any document.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.sources.scratch import stored

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def lehmer_rank(beginning: tuple[int, ...], size: int) -> int:
    """Rank of the first order of ``size`` items that starts with ``beginning``."""
    left, rank = list(range(size)), 0
    for place, item in enumerate(beginning):
        rank += left.index(item) * factorial(size - 1 - place)
        left.remove(item)
    return rank


@lru_cache(maxsize=4)
def removal_intervals(size: int) -> tuple[np.ndarray, ...]:
    """(failed set, step, first rank, end rank) of all orders in which the set is removed at the step."""
    found = []
    for step in range(size):
        for beginning in permutations(range(size), step + 1):
            first = lehmer_rank(beginning, size)
            passed = sum(1 << item for item in beginning[:-1])
            found += [(failed, step, first, first + factorial(size - 1 - step)) for failed in range(1 << size)
                      if failed >> beginning[-1] & 1 and not failed & passed]
    return tuple(np.array(found).T)


def _part_totals(names: str):
    """Totals of one part from its counts by failed set; at most one row for each set comes in."""
    size = len(names)

    def totals(counts: pd.DataFrame) -> pd.DataFrame:
        by_set = np.zeros((1 << size, 3), np.int64)
        by_set[counts["failed"]] = counts[["documents", "good", "toxic"]]
        failed, step, first, end = removal_intervals(size)
        change = np.zeros((size, factorial(size) + 1, 3), np.int64)
        np.add.at(change, (step, first), by_set[failed])
        np.subtract.at(change, (step, end), by_set[failed])
        removed = change.cumsum(axis=1)[:, :-1].transpose(1, 0, 2)

        orders = np.array(list(permutations(range(size))))
        sets = np.arange(1 << size)
        fails = np.array([by_set[sets >> f & 1 == 1, 0].sum() for f in range(size)])
        shapley = np.bincount(orders.ravel(), removed[:, :, 0].ravel(), size).astype(np.int64)
        columns = {
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], size),
            "step": np.tile(np.arange(1, size + 1), len(orders)),
            "kept": by_set[:, 0].sum() - removed[:, :, 0].cumsum(axis=1),
            "removed": removed[:, :, 0],
            "redundant": fails[orders] - removed[:, :, 0],
            "unique_fails": by_set[1 << orders, 0],
            "good_lost": removed[:, :, 1],
            "toxic_lost": removed[:, :, 2],
            "shapley": shapley[orders],
        }
        out = pd.DataFrame({name: np.ravel(column) for name, column in columns.items()})
        out.insert(0, "part", counts["part"].iloc[0])
        return out
    return totals


def audit_filters(rows: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Totals of every order of ``filters`` for each ``part`` of ``rows``.

    ``filters`` maps one letter each to the condition on which a row fails; ``rows`` also
    has the booleans ``good`` and ``toxic``. One row per part, order and step: how many
    rows are ``kept`` after the step and ``removed`` by it, are ``redundant`` (fail its
    filter, but went earlier), fail its filter alone (``unique_fails``), how many good and
    toxic ones it removes, and what its filter removes over all orders (``shapley``).
    An empty table gives no rows. With n filters there are n! orders, so use few.
    """
    failed = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(filters.values())), F.lit(0))
    counts = rows.groupBy("part", failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("good").cast("long")).alias("good"), F.sum(F.col("toxic").cast("long")).alias("toxic"))
    return counts.groupBy("part").applyInPandas(_part_totals("".join(filters)), AUDIT_SCHEMA)


def text_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, A, B, C, D) of every row: what the filters that look at one text find.

    A: under 200 words; B: fewer distinct words than half of all; C: over 2% capitals A-Z;
    D: any of the signs ``#$%&*|``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length("text") - F.length(F.translate("text", _CAPITALS, ""))
    return (rows.withColumn("words", words)
            .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                    (F.size("words") < 200).alias("A"),
                    (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
                    (100 * capitals > 2 * F.length("text")).alias("C"),
                    F.col("text").rlike("[#$%&*|]").alias("D")))


def quality_filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` of the corpus filters A to D and E, for each source.

    E fails every copy of a text but that with the smallest doc_id, over the whole table.
    A row is good or toxic if any row of ``labels`` with its doc_id says so.

    A null text is an empty one, a null source the part with the empty name. Rows without
    a doc_id are copies of nothing; of rows that repeat a doc_id and its text, none is a
    copy of the others. Texts are read whole, however long. An empty table gives no rows.
    Further columns play no part.
    """
    rows = stored(text_filters(docs), "filter-findings")
    # Joined on digest and id, so that the many copies of one text are dealt to many tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = (rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .withColumn("good", F.coalesce("good", F.lit(False))).withColumn("toxic", F.coalesce("toxic", F.lit(False))))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return audit_filters(rows, {name: F.col(name) for name in "ABCD"} | {"E": copy})
