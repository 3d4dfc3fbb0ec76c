"""Raw input tables: explicit schemas and readers.

Every feed is read with a declared schema instead of an inferred one, so a
change upstream fails loudly at read time and Parquet column pruning and
filter pushdown apply to exactly the declared columns.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, L, B, DB = (T.StringType(), T.DateType(), T.TimestampType(), T.LongType(),
                      T.BooleanType(), T.DoubleType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "medical_events": _schema(
        ("medical_event_id", S), ("patient_id", S), ("service_date", D), ("rendering_npi", S),
        ("referring_npi", S), ("billing_npi", S), ("billing_npi_confidence", S),
        ("diagnosis_codes", S), ("ndc11", S), ("procedure_code", S), ("procedure_code_type", S),
        ("place_of_service", S), ("plan_id", S)),
    "pharmacy_events": _schema(
        ("pharmacy_event_id", S), ("patient_id", S), ("fill_date", D), ("prescriber_npi", S),
        ("pharmacy_npi", S), ("diagnosis_code", S), ("ndc11", S), ("transaction_result", S),
        ("transaction_status", S), ("primary_plan_id", S), ("secondary_plan_id", S)),
    "patient_profiles": _schema(
        ("patient_id", S), ("patient_yob", D), ("patient_gender", S), ("patient_state", S),
        ("patient_zip3", S), ("valid_to_date", D)),
    "enrollment": _schema(("patient_id", S), ("start_date", D), ("end_date", D)),
    "providers": _schema(
        ("npi", S), ("provider_type", S), ("first_name", S), ("last_name", S),
        ("organization_name", S), ("primary_specialty", S), ("secondary_specialty", S),
        ("hco_primary_npi", S), ("provider_address", S), ("provider_city", S),
        ("provider_state", S), ("provider_zip", S), ("top_parent_npi", S),
        ("immediate_parent_npi", S), ("hospital_parent_npi", S)),
    "affiliations": _schema(
        ("affiliation_id", S), ("entity_npi", S), ("parent_hco_npi", S), ("hierarchy_type", S),
        ("status", S), ("relationship_type", S), ("modified_date", TS),
        ("status_update_time", TS)),
    "plans": _schema(("plan_id", S), ("payer_id", L), ("payer_name", S),
                     ("insurance_group", S), ("insurance_segment", S)),
    "zip_territory": _schema(
        ("zipcode", L), ("city", S), ("state", S), ("territory_id", S), ("territory_name", S),
        ("region_id", S), ("region_name", S)),
    "code_map": _schema(("bucket", S), ("subcategory", S), ("code", S), ("code_type", S)),
    "shipments": _schema(
        ("invoice_number", S), ("account_id", S), ("facility_name", S), ("account_type", S),
        ("facility_address", S), ("facility_zip", S), ("ndc", S), ("order_date", D),
        ("invoice_date", D), ("quantity_shipped", L), ("ship_to_postal_code", S),
        ("ingestion_date", TS), ("is_current", B)),
    "change_requests": _schema(
        ("id", S), ("name", S), ("object_type", S), ("type", S), ("status", S),
        ("created_date", TS), ("modified_date", TS), ("modified_by", S), ("entity_npi", S),
        ("first_name", S), ("last_name", S), ("organization_name", S), ("postal_code", S),
        ("city", S)),
    "change_lines": _schema(
        ("id", S), ("name", S), ("request_id", S), ("field_name", S), ("old_value", S),
        ("new_value", S), ("status", S), ("resolution_note", S), ("modified_date", TS)),
    "provider_records": _schema(
        ("record_id", L), ("entity_id", L), ("record_kind", S), ("entity_npi", S), ("entity_type", S),
        ("address_line_1", S), ("city", S), ("postal_code", S), ("address_status", S),
        ("verification_status", S), ("modified_date", TS), ("license_type", S), ("license_number", S),
        ("license_status", S), ("expiration_date", D), ("created_date", TS), ("status_update_time", TS),
        ("record_state", S), ("is_displayed", B)),
    "registry_records": _schema(("npi", S), ("record", S), ("fetched_at", TS)),
    "survey_answers": _schema(
        ("answer_id", L), ("target_id", L), ("account_npi", S), ("survey_name", S), ("status", S),
        ("question_order", T.IntegerType()), ("question_text", S), ("number_value", DB),
        ("response_value", S), ("text_value", S), ("modified_date", TS)),
    "crm_calls": _schema(("call_id", L), ("account_npi", S), ("attendee_type", S), ("call_date", D),
                         ("status", S), ("product", S)),
    "events": _schema(("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S),
                      ("value", DB), ("props", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def file_columns(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """Column names that a table's files hold, whatever the declared schema says."""
    return spark.read.parquet(table_path(base_dir, name)).columns


class Tables:
    """Lazily opened raw tables of one data folder (``<base>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def medical(self) -> DataFrame:
        return self.read("medical_events")

    @cached_property
    def pharmacy(self) -> DataFrame:
        return self.read("pharmacy_events")

    @cached_property
    def profiles(self) -> DataFrame:
        return self.read("patient_profiles")

    @cached_property
    def enrollment(self) -> DataFrame:
        return self.read("enrollment")

    @cached_property
    def providers(self) -> DataFrame:
        return self.read("providers")

    @cached_property
    def affiliations(self) -> DataFrame:
        return self.read("affiliations")

    @cached_property
    def plans(self) -> DataFrame:
        return self.read("plans")

    @cached_property
    def zip_territory(self) -> DataFrame:
        return self.read("zip_territory")

    @cached_property
    def code_map(self) -> DataFrame:
        return self.read("code_map")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.read("shipments")

    @cached_property
    def change_requests(self) -> DataFrame:
        return self.read("change_requests")

    @cached_property
    def change_lines(self) -> DataFrame:
        return self.read("change_lines")

    @cached_property
    def provider_records(self) -> DataFrame:
        return self.read("provider_records")

    @cached_property
    def registry_records(self) -> DataFrame:
        return self.read("registry_records")

    @cached_property
    def survey_answers(self) -> DataFrame:
        return self.read("survey_answers")

    @cached_property
    def crm_calls(self) -> DataFrame:
        return self.read("crm_calls")

    @cached_property
    def events(self) -> DataFrame:
        return self.read("events")
