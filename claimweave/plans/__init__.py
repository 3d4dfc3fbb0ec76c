"""The reports, one module per area.

The modules are loaded here in one fixed order: several modules state
their reports as DuckDB statements built from other modules' statements,
and loading them together keeps that independent of which module a caller
imports first.
"""

from claimweave.plans import attribution, claims, cohort, patient
from claimweave.plans import comorbidity, kpi, master, matching, payer, quality, survey

__all__ = ["attribution", "claims", "cohort", "comorbidity", "kpi", "master",
           "matching", "patient", "payer", "quality", "survey"]
