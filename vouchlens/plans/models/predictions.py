"""Predict outcomes from the features available when a referral or lead is created.

Each query trains on the rows before a cutoff, saves its model, and scores the later rows with the saved model.
Labels are returned alongside the scores so that the model can be evaluated.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import (
    timestamp_literal,
    valid_timezone_or_null,
    to_local_ntz,
)
from vouchlens.functions.logic import first_true_name
from vouchlens.functions.text import normalize_club, equals_ignore_case, normalize_label
from vouchlens.operators.as_of import join_as_of
from vouchlens.operators.classifier import Classifier
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import lookup
from vouchlens.plans.referrals import load_referrals
from vouchlens.plans.report.history import get_current_rows
from vouchlens.plans.report.readings import CORRECTED_CONFIG
from vouchlens.plans.report.validation import VALIDITY_COLUMN, load_validated_referrals
from vouchlens.plans.vocabulary import DEFAULT_AS_OF, FAILED, SUCCESSFUL, WON
from vouchlens.sources.catalog import read_typed_table
from vouchlens.sources.schema import LEAD_LOGS, MEMBER_LOGS, STATUSES
from vouchlens.sources.scratch import materialize, scratch_folder

DEFAULT_CUTOFF = datetime(2024, 3, 1)

# No model uses the referee's membership as a feature. Snapshots are undated, so it would cause target leakage.
INVALID_REFERRAL = Classifier(
    ["source", "club", "day_part", "standing", "source_standing", "source_month_end"],
    group="referrer_id",
)
REFERRAL_SUCCESS = Classifier(
    ["source", "club", "day_part", "lead_category", "lead_status"], group="referrer_id"
)
LEAD_CONVERSION = Classifier(["category", "club", "day_part", "first_status"])


def invalid_referral_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    as_of: datetime = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that the corrected report marks a new referral invalid, to prioritize it for review."""
    membership_status = first_true_name(
        {
            "unknown": F.isnull("user_log_id"),
            "deleted": F.col("is_deleted"),
            "active": F.col("expiry_instant") > timestamp_literal(as_of),
        },
        otherwise="lapsed",
    )
    local_time = _club_local_time("referral_instant", F.col("referrer_zone"))
    # A reward requires a payment in the same month as the referral, which is less likely near month end.
    is_month_end = F.dayofmonth(local_time) > 25
    source = normalize_label("referral_source")
    features = _to_categorical(
        source=source,
        club=normalize_club("referrer_homeclub"),
        day_part=_time_of_day_bucket(local_time),
        standing=membership_status,
        source_standing=F.concat_ws("/", source, membership_status),
        source_month_end=F.when(is_month_end, source),
    )
    examples = (
        load_validated_referrals(spark, data_dir, as_of, CORRECTED_CONFIG)
        .groupBy(
            "referral_id",
            "referrer_id",
            F.col("referral_instant").alias("at"),
            *features,
        )
        .agg((~F.bool_and(VALIDITY_COLUMN)).alias("label"))
    )
    return _train_then_score(
        INVALID_REFERRAL, examples, "referral_id", cutoff, model_dir
    )


def referral_success_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a referral succeeds. The label is null while the outcome is pending."""
    referrals = load_referrals(spark, data_dir).withColumnRenamed("referral_at", "at")
    lead_history = read_typed_table(spark, data_dir, LEAD_LOGS).selectExpr(
        "lead_id AS referee_id",
        "unix_micros(created_at) AS at",
        "id",
        "source_category",
        "current_status",
    )
    # Subtract one microsecond so that the as-of join excludes lead rows with the referral's exact timestamp.
    probes = referrals.selectExpr(
        "referral_id", "referee_id", "unix_micros(at) - 1 AS at"
    ).dropna()
    leads = join_as_of(
        probes,
        lead_history.dropna(subset=["referee_id", "at"]),
        "referee_id",
        "at",
        "referral_id",
        ["id"],
    )
    outcome = F.when(equals_ignore_case("description", SUCCESSFUL), True).when(
        equals_ignore_case("description", FAILED), False
    )
    status_labels = read_typed_table(spark, data_dir, STATUSES).select(
        "id", outcome.alias("label")
    )
    members = get_current_rows(
        read_typed_table(spark, data_dir, MEMBER_LOGS), MEMBER_LOGS
    )

    enriched = lookup(
        referrals, leads.select("referral_id", "previous").dropna(), "referral_id"
    )
    enriched = lookup(
        enriched,
        members.select("user_id", "homeclub", "zone"),
        {"referrer_id": "user_id"},
    )
    examples = lookup(
        enriched, status_labels, {"user_referral_status_id": "id"}
    ).select(
        "referral_id",
        "referrer_id",
        "at",
        "label",
        *_to_categorical(
            source=normalize_label("referral_source"),
            club=normalize_club("homeclub"),
            day_part=_time_of_day_bucket(_club_local_time("at", F.col("zone"))),
            lead_category=normalize_label("previous.source_category"),
            lead_status=normalize_label("previous.current_status"),
        ),
    )
    return _train_then_score(
        REFERRAL_SUCCESS, examples, "referral_id", cutoff, model_dir
    )


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that a lead converts, using features from its first record only."""
    lead_struct = F.struct(
        "created_at",
        "id",
        "source_category",
        "preferred_location",
        "timezone_location",
        "current_status",
    )
    leads = (
        read_typed_table(spark, data_dir, LEAD_LOGS)
        .dropna(subset=["lead_id", "created_at"])
        .groupBy("lead_id")
        .agg(
            *alias_columns(
                first=F.min(lead_struct),
                label=F.bool_or(equals_ignore_case("current_status", WON)),
            )
        )
        .select("lead_id", "label", "first.*")
    )
    examples = leads.select(
        "lead_id",
        F.col("created_at").alias("at"),
        "label",
        *_to_categorical(
            category=normalize_label("source_category"),
            club=normalize_club("preferred_location"),
            day_part=_time_of_day_bucket(
                _club_local_time(
                    "created_at", valid_timezone_or_null("timezone_location")
                )
            ),
            first_status=normalize_label("current_status"),
        ),
    )
    return _train_then_score(LEAD_CONVERSION, examples, "lead_id", cutoff, model_dir)


def _train_then_score(
    classifier: Classifier,
    examples: DataFrame,
    key: str,
    cutoff: datetime,
    model_dir: str | None,
) -> DataFrame:
    model_dir = model_dir or scratch_folder(examples.sparkSession, "model")
    materialized = materialize(examples).frame
    is_before_cutoff = F.col("at") < timestamp_literal(cutoff)
    model = classifier.train(
        materialized.filter(is_before_cutoff & F.isnotnull("label")), model_dir
    )
    return model.score(materialized.filter(~is_before_cutoff)).select(
        key, "label", "score"
    )


def _to_categorical(**features: Column) -> list[Column]:
    """Cast features to strings, mapping null to an empty string so that missing values form their own category."""
    return [
        F.coalesce(value.cast("string"), F.lit("")).alias(name)
        for name, value in features.items()
    ]


def _club_local_time(timestamp_column: str, timezone: Column) -> Column:
    return to_local_ntz(timestamp_column, F.coalesce(timezone, F.lit("UTC")))


def _time_of_day_bucket(local_time: Column) -> Column:
    return F.floor(F.hour(local_time) / 4)
