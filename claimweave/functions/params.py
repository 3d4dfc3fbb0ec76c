"""Study parameters: reporting dates, look-back windows and code sets.

Every rule that names a code, a date or a threshold reads it from here, so a
study with another disease, therapy or cutoff only needs another
``StudyParams``.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class StudyParams:
    # Reporting cutoff: last day of the last complete month of both feeds.
    as_of: dt.date = dt.date(2024, 2, 29)
    # Start of the diagnosis history used for cohorts and attribution.
    history_start: dt.date = dt.date(2020, 8, 1)
    # Start of the whole study period (earliest claims considered).
    study_start: dt.date = dt.date(2019, 1, 1)
    # Start of the "recent treatment" window for cohort membership.
    recent_tx_start: dt.date = dt.date(2023, 8, 1)
    # Launch of the new therapy; its generic procedure code counts from here.
    new_launch: dt.date = dt.date(2023, 6, 1)
    # Disease diagnosis codes: specific and unspecific.
    dx_specific: tuple[str, ...] = ("E7521", "E7522")
    dx_unspecific: tuple[str, ...] = ("E7529",)
    # Incumbent therapy: drug codes and procedure code.
    incumbent_ndcs: tuple[str, ...] = ("72140011201", "72140011205")
    incumbent_procedures: tuple[str, ...] = ("J3285",)
    # New therapy: drug codes and the generic procedure code.
    new_ndcs: tuple[str, ...] = ("81766020101", "81766020110")
    new_generic_procedures: tuple[str, ...] = ("J3590",)

    @property
    def dx_codes(self) -> tuple[str, ...]:
        return self.dx_specific + self.dx_unspecific

    @property
    def therapy_ndcs(self) -> tuple[str, ...]:
        return self.incumbent_ndcs + self.new_ndcs

    def one_month_earlier(self) -> "StudyParams":
        """The parameters of the refresh a month before: cutoff and rolling windows move, fixed dates stay."""
        earlier = lambda first: (first - dt.timedelta(days=1)).replace(day=1)
        return dataclasses.replace(self, as_of=self.as_of.replace(day=1) - dt.timedelta(days=1),
                                   history_start=earlier(self.history_start), recent_tx_start=earlier(self.recent_tx_start))

    def with_cutoff(self, cutoff: dt.date) -> "StudyParams":
        return dataclasses.replace(self, as_of=cutoff)


DEFAULT_PARAMS = StudyParams()
