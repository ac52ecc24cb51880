"""staffscope: school staffing analytics as Spark DataFrame jobs.

The package turns raw operational extracts (organizations, staff assignments,
enrollments, job postings and their code dictionary) into yearly and monthly
snapshots and the reports built on them. Every job is a lazy DataFrame plan;
Catalyst and adaptive query execution choose the physical strategy.
"""

from staffscope.settings import Settings

__all__ = ["Settings"]
