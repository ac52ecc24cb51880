"""A run context: one extract folder, one as-of date, memoized building blocks.

Reports are built from a handful of shared intermediate DataFrames (current
versions, the organization dimension, the yearly expansions). The context
builds each once per run, so a composite report reuses the same plan
fragments and Spark can reuse their exchanges.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staffscope.functions.calendar import academic_year_of
from staffscope.operators.dimensions import org_dimension
from staffscope.settings import DEFAULT, Settings
from staffscope.sources.extracts import Extracts


class Context:
    def __init__(self, spark: SparkSession, base_dir: str, as_of: date | None = None,
                 settings: Settings = DEFAULT, extracts: Extracts | None = None):
        self.spark = spark
        self.ex = extracts if extracts is not None else Extracts(spark, base_dir)
        self.settings = settings
        self._as_of = as_of
        self._memo: dict[str, DataFrame] = {}

    @cached_property
    def as_of(self) -> date:
        return self.ex.resolve_as_of(self._as_of)

    @cached_property
    def whole_history(self) -> Context:
        """The same run without the snapshots' lookback and caps on years, for forecasts."""
        every = replace(self.settings, staff_max_offset=9_999, student_max_offset=9_999, lookback_years=9_999)
        return Context(self.spark, "", self.as_of, every, self.ex)

    @property
    def min_year(self) -> int:
        """Earliest school year kept by the lookback (years > year(as_of) - lookback)."""
        return self.as_of.year - self.settings.lookback_years + 1

    @property
    def current_school_year(self) -> int:
        return academic_year_of(self.as_of, self.settings.school_year_month)

    def table(self, name: str) -> DataFrame:
        return self.ex.table(name)

    def distinct(self, name: str) -> DataFrame:
        return self.memo(f"distinct:{name}", lambda: self.ex.distinct(name))

    def current(self, name: str) -> DataFrame:
        return self.memo(f"current:{name}", lambda: self.ex.current(name))

    def memo(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def org_dim(self) -> DataFrame:
        return self.memo("org_dim", lambda: org_dimension(
            self.table("edorg"), self.table("edorg_address"), self.table("descriptor")))
