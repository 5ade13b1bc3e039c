"""Validation stage: apply two acceptance rules and five rejection rules to each referral."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.clock import (
    calendar_days_between,
    timestamp_ntz_literal,
    timestamp_literal,
    to_local_ntz,
)
from vouchlens.functions.logic import all_of
from vouchlens.operators.rules import RuleSet
from vouchlens.plans.report.enrich import load_enriched
from vouchlens.plans.report.readings import DEFAULT_CONFIG, CorrectionConfig
from vouchlens.plans.vocabulary import (
    DEFAULT_AS_OF,
    FAILED,
    NEW_MEMBERSHIP,
    PAID,
    PENDING,
    SUCCESSFUL,
)

VALIDITY_COLUMN = "is_business_logic_valid"


@dataclass(frozen=True)
class RulePredicates:
    """Predicates on an enriched referral, used to build the rules. Each is null if a required input is null."""

    has_reward: Column
    lacks_reward: Column
    has_zero_reward: Column
    is_successful: Column
    is_pending_or_failed: Column
    names_transaction: Column
    is_paid: Column
    is_new_membership: Column
    paid_after_referral: Column
    paid_before_referral: Column
    same_month_number: Column
    same_year: Column
    membership_active: Column
    member_exists: Column
    reward_granted: Column

    @classmethod
    def of(
        cls, as_of: datetime, reading: CorrectionConfig = DEFAULT_CONFIG
    ) -> RulePredicates:
        """Build the predicates, checking membership expiry against `as_of`."""
        if reading.true_time_order:
            referred_at = F.col("referral_instant")
            paid_at = F.col("transaction_instant")
            paid_at_local = to_local_ntz(paid_at, F.col("report_zone"))
            is_active = F.col("expiry_instant") > timestamp_literal(as_of)
        else:
            referred_at = F.col("referral_at")
            paid_at = F.col("transaction_at")
            paid_at_local = paid_at
            is_active = F.col("membership_expired_date") > timestamp_ntz_literal(as_of)
        reward = F.col("reward_value")
        status = F.col("referral_status")
        return cls(
            has_reward=reward > 0,
            lacks_reward=F.isnull(reward),
            has_zero_reward=reward == 0,
            is_successful=status == SUCCESSFUL,
            is_pending_or_failed=status.isin(PENDING, FAILED),
            names_transaction=F.isnotnull("transaction_id"),
            is_paid=F.col("transaction_status") == PAID,
            is_new_membership=F.col("transaction_type") == NEW_MEMBERSHIP,
            paid_after_referral=paid_at > referred_at,
            paid_before_referral=paid_at < referred_at,
            same_month_number=F.month(paid_at_local) == F.month("referral_at"),
            same_year=F.year(paid_at_local) == F.year("referral_at"),
            membership_active=is_active,
            member_exists=~F.col("is_deleted"),
            reward_granted=F.col("is_reward_granted"),
        )

    def reward_conditions(self) -> list[Column]:
        """Return the conditions a referral must meet to qualify for its reward."""
        return [
            self.is_successful,
            self.names_transaction,
            self.is_paid,
            self.is_new_membership,
            self.paid_after_referral,
            self.same_month_number,
            self.same_year,
            self.membership_active,
            self.member_exists,
            self.reward_granted,
        ]

    def rules(self) -> RuleSet:
        """Build the referral programme's rule set. Rejection rules are listed in the order alerts report them."""
        return RuleSet(
            accept={
                "valid_rewarded": all_of([self.has_reward, *self.reward_conditions()]),
                "valid_unrewarded": self.is_pending_or_failed & self.lacks_reward,
            },
            reject={
                "reward_without_success": self.has_reward & ~self.is_successful,
                "reward_without_transaction": self.has_reward & ~self.names_transaction,
                "paid_without_reward": all_of(
                    [
                        self.lacks_reward,
                        self.names_transaction,
                        self.is_paid,
                        self.paid_after_referral,
                    ]
                ),
                "success_without_reward": self.is_successful
                & (self.lacks_reward | self.has_zero_reward),
                "transaction_before_referral": self.paid_before_referral,
            },
        )


def apply_validation_rules(
    enriched_df: DataFrame, as_of: datetime, reading: CorrectionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the seven rule flags, the validity flag and `num_reward_days` (days from referral to latest reward log)."""
    validated_df = (
        RulePredicates.of(as_of, reading).rules().evaluate(enriched_df, VALIDITY_COLUMN)
    )
    return validated_df.withColumn(
        "num_reward_days", calendar_days_between("referral_at", "reward_granted_at")
    )


def load_validated_referrals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    reading: CorrectionConfig = DEFAULT_CONFIG,
    with_category: bool = False,
) -> DataFrame:
    """Build validated report rows from the stored tables, keeping all intermediate columns for downstream analyses."""
    return apply_validation_rules(
        load_enriched(spark, data_dir, reading, with_category), as_of, reading
    )


def referral_rule_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the seven rule flags and the validity flag for each referral."""
    rules = RulePredicates.of(as_of).rules()
    validated_df = rules.evaluate(load_enriched(spark, data_dir), VALIDITY_COLUMN)
    return validated_df.select("referral_id", *rules.names, VALIDITY_COLUMN)
