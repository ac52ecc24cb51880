"""Constants of the snapshot rules, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Calendar and classification constants used by every snapshot.

    The three cut-over months are deliberate: a staff interval's first school
    year turns over in June (summer hires count for the coming year), its last
    year and all flags turn over in July, and job postings use an
    August-to-July hiring year.
    """

    staff_first_year_month: int = 6
    school_year_month: int = 7
    hiring_year_month: int = 8
    staff_max_offset: int = 40
    student_max_offset: int = 12
    lookback_years: int = 10
    retirement_age: int = 56
    multiple_race_label: str = "Multiple"
    no_label: str = "None"
    district_segment: str = "District"


DEFAULT = Settings()
