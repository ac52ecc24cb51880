"""Filled postings matched to the assignments that filled them, each assignment once at most.

All postings of an organization and classification rank its assignments alike: by begin
date, then by person. So the stable matching is unique and found in one pass by date: the
assignments of a day choose, in the order of their people, among the postings still open to them.

Spark sorts postings and assignments by date within each organization and classification,
on disk where they are many. A task reads this stream and holds only the postings that an
assignment can still fill.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from datetime import date
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffscope.plans.context import Context
from staffscope.plans.vacancy_reports import filled_postings

GROUP = ["EducationOrganizationId", "StaffClassificationDescriptorId"]
ROWS_OUT = 10_000
MATCH_SCHEMA = ("EducationOrganizationId bigint, RequisitionNumber string, DatePosted int, DatePostingRemoved int, "
                "StaffUSI bigint, BeginDate int")


class OpenPostings:
    """Postings of one group that no assignment has filled yet, by their two dates (days since 1970)."""

    def __init__(self):
        self.numbers: dict[tuple[int, int], deque[str]] = defaultdict(deque)

    def add(self, posted: int, removed: int, number: str) -> None:
        """Postings of the same dates must come in the order of their numbers."""
        self.numbers[removed, posted].append(number)

    def close_before(self, removed: int) -> Iterator[tuple[str, int, int]]:
        """Take out (number, posted, removed) of all postings removed before this day."""
        for dates in [d for d in self.numbers if d[0] < removed]:
            for number in self.numbers.pop(dates):
                yield number, dates[1], dates[0]

    def best_for(self, day: int) -> Iterator[tuple[str, int, int]]:
        """Take out postings as an assignment that begins on ``day`` prefers them."""
        def preference(dates: tuple[int, int]) -> tuple[int, int]:
            return abs(dates[0] - day), dates[1]

        for _, tied in groupby(sorted(self.numbers, key=preference), preference):
            tied = list(tied)
            while tied := [d for d in tied if d in self.numbers]:
                dates = min(tied, key=lambda d: self.numbers[d][0])
                number = self.numbers[dates].popleft()
                if not self.numbers[dates]:
                    del self.numbers[dates]
                yield number, dates[1], dates[0]


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _matches(events: Iterator[tuple], grace_days: int) -> Iterator[tuple]:
    """One row per posting from events (organization, classification, day, StaffUSI, number, removed)."""
    for (organization, _), group in groupby(events, lambda e: e[:2]):
        postings = OpenPostings()
        for day, today in groupby(group, lambda e: e[2]):
            for starts, those in groupby(today, lambda e: e[3] is not None):
                if not starts:
                    for *_, number, removed in those:
                        postings.add(day, removed, number)
                    continue
                for posting in postings.close_before(day - grace_days):
                    yield organization, *posting, None, None
                # The assignment comes first, so that no posting is taken out for nobody.
                for event, posting in zip(those, postings.best_for(day)):
                    yield organization, *posting, event[3], day
        for posting in postings.close_before(1 << 40):
            yield organization, *posting, None, None


def match_one_to_one(postings: DataFrame, assignments: DataFrame, grace_days: int = 60) -> DataFrame:
    """The stable matching of filled ``postings`` and ``assignments``, one row per posting.

    An assignment can fill a posting of its organization and classification if it begins
    between posting and removal plus ``grace_days``. Postings prefer the earliest beginning,
    then the smallest StaffUSI; assignments the removal nearest to their beginning, then the
    earlier posting, then the smaller number.
    """
    opened = postings.select(*GROUP, F.unix_date("DatePosted").alias("day"), F.lit(None).cast("bigint").alias("StaffUSI"),
                             "RequisitionNumber", F.unix_date("DatePostingRemoved").alias("removed"))
    begun = assignments.join(postings.select(*GROUP).distinct(), GROUP, "left_semi").select(
        *GROUP, F.unix_date("BeginDate").alias("day"), "StaffUSI", F.lit(None).cast("string").alias("RequisitionNumber"), F.lit(None).cast("int").alias("removed"))
    order = [*GROUP, "day", F.col("StaffUSI").asc_nulls_first(), "RequisitionNumber"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in MATCH_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        for row in _matches(_events(batches), grace_days):
            rows.append(row)
            if len(rows) == ROWS_OUT:
                yield batch()
                rows = []
        yield batch()

    found = opened.unionByName(begun).repartition(*GROUP).sortWithinPartitions(*order).mapInArrow(match, MATCH_SCHEMA)
    dated = {name: F.date_from_unix_date(name) for name in ("DatePosted", "DatePostingRemoved", "BeginDate")}
    return found.withColumn("DaysToStart", F.col("BeginDate") - F.col("DatePosted")).withColumns(dated)


def one_to_one_fill_match(spark: SparkSession, sf_dir: str, as_of: date | None = None) -> DataFrame:
    """Each filled posting with the assignment that filled it, so that no hire is counted twice."""
    ctx = Context(spark, sf_dir, as_of)
    return match_one_to_one(filled_postings(ctx), ctx.current("staff_assignment"))
