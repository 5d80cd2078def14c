"""Label and feature configuration that changes between yearly runs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

# The first fall whose census is complete enough to study.
FIRST_STUDY_YEAR = 2017

# Cutoff (month, day) for counting registrations for the coming fall.
SIGN_UP_DEADLINE = (5, 21)


@dataclass(frozen=True)
class LabelPolicy:
    """The boundary between census-based and registration-based labels.

    `boundary_year` is the last labelled fall. The following census is not final yet, so that year's students count
    as retained if they had a valid registration for the next fall at `as_of`, a timezone-naive local time.
    """

    boundary_year: int
    as_of: datetime

    @classmethod
    def for_year(cls, boundary_year: int) -> LabelPolicy:
        """Create a policy that counts registrations at the standard cutoff in the following spring."""
        return cls(boundary_year, datetime(boundary_year + 1, *SIGN_UP_DEADLINE))

    @property
    def coming_year(self) -> int:
        return self.boundary_year + 1


CURRENT_LABELS = LabelPolicy.for_year(2024)


@dataclass(frozen=True)
class FeatureOptions:
    """Options for building the feature table.

    point_in_time_flags: set `advantage` and `started_pave` only from evidence dated up to the row's census
        fall. By default they are person-level flags, so later evidence also sets them for earlier years.
    concurrent_by_course: also accept courses in the high-school format as evidence for `advantage`.
    pacific_islander_fallback: fall back to the system's race code to classify a person as Pacific Islander.
        By default only self-reported race is used.
    strict: fail on an unparseable high-school GPA or a student-year with conflicting sources.
    """

    labels: LabelPolicy = CURRENT_LABELS
    point_in_time_flags: bool = False
    concurrent_by_course: bool = False
    pacific_islander_fallback: bool = False
    strict: bool = False

    def a_year_earlier(self) -> FeatureOptions:
        return replace(self, labels=LabelPolicy.for_year(self.labels.boundary_year - 1))


DEFAULT_OPTIONS = FeatureOptions()
