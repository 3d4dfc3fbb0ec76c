"""Wiring of raw tables to derived frames for one data folder.

A ``Workspace`` opens the raw tables of a folder and builds each derived
frame once, so reports that share inputs share one definition: the unified
claims, the event tables, the cohort and the primary provider are defined
in exactly one place.

With ``materialize=True`` the two shared intermediates that every composite
report reads -- the disease/therapy events of the study period and all
claims of cohort patients -- are written once as tables in the session's
shared folder and read back.  Reports then scan those small tables instead
of re-scanning the claim feeds once per window, and the written tables cut
the lineage, so a lost executor never forces a rescan of the raw feeds.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions.params import DEFAULT_PARAMS, StudyParams
from claimweave.plans import attribution, claims, cohort, comorbidity, patient
from claimweave.session import shared_dir
from claimweave.sources.tables import Tables


class Workspace:
    def __init__(self, spark: SparkSession, base_dir: str,
                 params: StudyParams = DEFAULT_PARAMS, materialize: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.p = params
        self.t = Tables(spark, base_dir)
        self.materialize = materialize
        self._store = None
        self._built: dict[str, DataFrame] = {}

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the shared folder and read it back (when materialising)."""
        if not self.materialize:
            return df
        if self._store is None:
            self._store = os.path.join(shared_dir(self.spark), "workspace",
                                       uuid.uuid4().hex[:12])
        path = os.path.join(self._store, name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The frame that ``build`` returns, built (and written, when materialising) at its first use."""
        if name not in self._built:
            self._built[name] = self._keep(build(), name)
        return self._built[name]

    # -- claims -------------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return claims.claims_base(self.t.medical, self.t.pharmacy)

    @cached_property
    def unified(self) -> DataFrame:
        return self.base.select(*claims.UNIFIED_COLUMNS)

    @cached_property
    def events(self) -> DataFrame:
        """Disease/therapy events over the diagnosis history window.

        A filter of the study-period events (same distinct rows restricted to
        the later window), so both windows share one scan of the claims.
        """
        return self.study_events.where(F.col("event_date") >= F.lit(self.p.history_start))

    @cached_property
    def study_events(self) -> DataFrame:
        """Disease/therapy events over the whole study period."""
        return self._keep(claims.select_claims(self.base, self.p, self.p.study_start,
                                               self.p.as_of), "study_events")

    @cached_property
    def cohort_claims(self) -> DataFrame:
        """Every claim (all base columns) of cohort patients."""
        return self._keep(self.base.join(self.cohort.select("patient_id"), "patient_id",
                                         "left_semi"), "cohort_claims")

    @cached_property
    def matches(self) -> DataFrame:
        """Claim codes matched to the comorbidity code map (study period)."""
        return self._keep(comorbidity.code_set_match(self.base, self.t.code_map, self.p),
                          "code_matches")

    # -- cohort -------------------------------------------------------------
    @cached_property
    def cohort(self) -> DataFrame:
        return self._keep(cohort.tiered_cohort(self.study_events, self.p), "cohort")

    @cached_property
    def active_cohort(self) -> DataFrame:
        return cohort.active_cohort(self.base, self.study_events, self.demographics, self.p)

    @cached_property
    def index(self) -> DataFrame:
        return cohort.index_lookback(self.study_events)

    @cached_property
    def spans(self) -> DataFrame:
        return cohort.merge_intervals(self.t.enrollment)

    @cached_property
    def enrolled(self) -> DataFrame:
        return cohort.continuous_enrollment(self.index, self.spans)

    # -- patients -----------------------------------------------------------
    @cached_property
    def geography(self) -> DataFrame:
        return patient.current_geography(self.t.profiles, self.p)

    @cached_property
    def demographics(self) -> DataFrame:
        return patient.patient_demographics(self.t.profiles, self.geography, self.p)

    @cached_property
    def therapy(self) -> DataFrame:
        return patient.current_therapy(self.study_events, self.base, self.p)

    @cached_property
    def severity(self) -> DataFrame:
        return patient.severity_flag(self.cohort_claims, self.cohort, self.t.code_map, self.p)

    # -- attribution --------------------------------------------------------
    @cached_property
    def primary(self) -> DataFrame:
        return self._keep(attribution.primary_provider(self.events, self.cohort, self.t.providers),
                          "primary_provider")

    @cached_property
    def first_last(self) -> DataFrame:
        return attribution.first_last_provider(self.events, self.cohort_claims, self.cohort,
                                               self.p)

    @cached_property
    def top_wide(self) -> DataFrame:
        return attribution.top_providers_wide(self.cohort_claims, self.cohort, self.p)
