"""Surveys of providers: latest answers, sections, territories and reconciliation.

Responses are a long table, one row per (respondent, question, version).
Windows only ever run per respondent (bounded by questionnaire length), and
the wide pivot uses the questionnaire's own question numbers as its value
list, so its width never depends on data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimweave.operators.picks import first_per_group

SURVEY_SCHEMA = ("survey_target string, survey string, question_id string, "
                 "question_text string, order int, response string, number double, "
                 "text string, modified_date timestamp")
# Question whose numeric answer is a patient count.
PATIENT_COUNT_QUESTION = "PATIENT_COUNT"


def is_organization_survey(col: str = "survey") -> F.Column:
    """Organisation surveys name HCO in their survey type; the rest are individual ones."""
    return F.coalesce(F.upper(F.col(col)).contains("HCO"), F.lit(False))


def latest_answers(responses: DataFrame) -> DataFrame:
    """Latest version per (respondent, question) with the first non-null answer.

    The answer is the numeric column, else the response, else the free text.
    """
    latest = first_per_group(responses, ["survey_target", "question_id"], [
        F.col("modified_date").desc_nulls_last(), F.col("survey").asc_nulls_last(),
        F.col("response").asc_nulls_last(), F.col("text").asc_nulls_last()])
    answer = F.coalesce(F.col("number").cast("string"), F.col("response"), F.col("text"))
    return latest.select(
        "survey_target", "survey", "question_id", "question_text", "order",
        answer.alias("answer"),
        F.coalesce(F.col("number"), F.col("response").try_cast("double")).alias("answer_number"),
        "modified_date")


def is_header(col: str = "question_text") -> F.Column:
    """All-caps question text (letters present, none lower-case) marks a section header."""
    c = F.col(col)
    return c.rlike("[A-Z]") & (F.upper(c) == c)


def sections_long(answers: DataFrame) -> DataFrame:
    """Fill section headers down, drop them and renumber each survey's questions.

    A question has the same number for all respondents of its survey, also for
    those who skipped an earlier one.
    """
    w = Window.partitionBy("survey_target").orderBy(F.col("order").asc_nulls_last(),
                                                    F.col("question_id"))
    filled = answers.withColumn(
        "section", F.last(F.when(is_header(), F.col("question_text")), ignorenulls=True)
        .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    questions = filled.where(~is_header())
    in_survey = Window.partitionBy("survey").orderBy(F.col("first").asc_nulls_last(), "question_id")
    numbers = questions.groupBy("survey", "question_id").agg(F.min("order").alias("first")).select(
        F.col("survey").alias("of_survey"), F.col("question_id").alias("of_question"),
        F.row_number().over(in_survey).alias("question_no"))
    return questions.join(numbers, F.col("survey").eqNullSafe(F.col("of_survey"))
                          & F.col("question_id").eqNullSafe(F.col("of_question"))).select(
        "survey_target", "survey", "section", "question_no", "question_text", "answer")


def survey_sections(answers: DataFrame) -> DataFrame:
    """One row per respondent with its answers pivoted by question number."""
    long = sections_long(answers)
    numbers = sorted(r[0] for r in long.select("question_no").distinct().collect())
    return (long.groupBy("survey_target", "survey")
            .pivot("question_no", numbers).agg(F.first("answer"))
            .withColumnsRenamed({str(n): f"q_{n}" for n in numbers}))


def survey_territory(answers: DataFrame, providers: DataFrame, territory: DataFrame,
                     affiliation: DataFrame) -> DataFrame:
    """Territory and account lead of each respondent, joined as HCO or HCP by survey type.

    Organisation surveys use the organisation's own territory; individual
    surveys use the individual's.  The account lead is the organisation the
    respondent reports to (itself for organisations).
    """
    resp = answers.select("survey_target", "survey").distinct()
    typed = resp.withColumn("entity_type",
                            F.when(is_organization_survey(), "HCO").otherwise("HCP"))
    terr = territory.select(F.col("npi").alias("survey_target"), "territory_id",
                            "territory_name", "region_id")
    lead = affiliation.select(F.col("npi").alias("survey_target"),
                              F.col("hco_npi").alias("hcp_lead"))
    j = typed.join(terr, "survey_target", "left").join(lead, "survey_target", "left")
    return j.select("survey_target", "survey", "entity_type", "territory_id", "territory_name",
                    "region_id",
                    F.when(F.col("entity_type") == "HCO", F.col("survey_target"))
                    .otherwise(F.col("hcp_lead")).alias("account_lead_npi"))


def survey_reconcile(answers: DataFrame, links: DataFrame,
                     question: str = PATIENT_COUNT_QUESTION) -> DataFrame:
    """Per organisation: the greater of its own count and the sum of its individuals'."""
    counts = answers.where(F.col("question_id") == question).select(
        "survey_target", "survey", "answer_number")
    own = counts.where(is_organization_survey()).select(
        F.col("survey_target").alias("hco_npi"), F.col("answer_number").alias("hco_count"))
    members = links.select(F.col("parent_hco_npi").alias("hco_npi"),
                           F.col("entity_npi").alias("survey_target")).distinct()
    summed = (members.join(counts.where(~is_organization_survey()), "survey_target")
              .groupBy("hco_npi").agg(F.sum("answer_number").alias("hcp_sum"),
                                      F.count("*").alias("hcp_respondents")))
    j = own.join(summed, "hco_npi", "full")
    hco, hcp = F.coalesce("hco_count", F.lit(0.0)), F.coalesce("hcp_sum", F.lit(0.0))
    return j.select("hco_npi", "hco_count", "hcp_sum",
                    F.coalesce("hcp_respondents", F.lit(0)).cast("bigint")
                    .alias("hcp_respondents"),
                    F.greatest(hco, hcp).alias("patient_count"),
                    F.when(hco >= hcp, "HCO").otherwise("HCP_SUM").alias("winning_source"))


def engagement_flags(targets: DataFrame, calls: DataFrame, surveyed: DataFrame,
                     start, end) -> DataFrame:
    """Flag target accounts called in [start, end] or surveyed; list untargeted callees.

    ``calls`` has (account_id, call_date, status); ``surveyed`` has account_id.
    Returns one row per target plus one row per called account missing from
    the target list (``is_target`` false).
    """
    done = calls.where(F.upper(F.trim("status")) == "COMPLETED")
    in_period = (done.where(F.col("call_date").between(F.lit(start), F.lit(end)))
                 .groupBy("account_id").agg(F.count("*").alias("calls"),
                                            F.max("call_date").alias("last_call_date")))
    tgt = targets.select("account_id").distinct().withColumn("is_target", F.lit(True))
    surv = surveyed.select("account_id").distinct().withColumn("surveyed", F.lit(True))
    j = tgt.join(in_period, "account_id", "full").join(surv, "account_id", "left")
    return j.select(
        "account_id", F.coalesce("is_target", F.lit(False)).alias("is_target"),
        (F.coalesce("calls", F.lit(0)) > 0).alias("called"),
        F.coalesce("surveyed", F.lit(False)).alias("surveyed"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"), "last_call_date",
        (F.col("is_target").isNull() & F.col("calls").isNotNull()).alias("missing_from_targets"))
