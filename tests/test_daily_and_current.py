"""Daily web metrics and the current region, on a few rows made up for the test."""

import datetime as dt

from claimweave.functions.params import StudyParams
from claimweave.plans.kpi import web_metrics
from claimweave.plans.patient import current_geography


def test_users_with_other_events_count_for_the_day(spark):
    day = dt.datetime(2024, 1, 5, 8)
    events = spark.createDataFrame(
        [("u1", "view", 4.0, day), ("u2", "refund", 1.0, day), ("u3", None, 1.0, day), ("u1", "click", 1.0, day)],
        "user_id string, event_type string, value double, ts timestamp")
    row = web_metrics(events).first()
    assert (row["daily_users"], row["engaged_value"], row["clicks"], row["form_submissions"]) == (3, 4.0, 1, 0)


def test_region_is_chosen_before_it_is_cleaned(spark):
    profiles = spark.createDataFrame([("p", "CA", "902", None), ("p", "CA", "000", None)],
                                     "patient_id string, patient_state string, patient_zip3 string, valid_to_date date")
    row = current_geography(profiles, StudyParams(as_of=dt.date(2024, 2, 29))).first()
    assert (row["patient_state"], row["patient_zip3"], row["is_valid"]) == ("CA", None, True)
