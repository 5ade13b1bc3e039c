"""Test referral validation by changing one condition at a time on a valid, rewarded referral."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cache

import pytest

from tests import tables
from tests.comparison import rows_by_key, sorted_rows
from vouchlens.plans import report
from vouchlens.plans.report.readings import (
    CORRECTED_CONFIG,
    DEFAULT_CONFIG,
    CorrectionConfig,
)
from vouchlens.plans.report.validation import (
    VALIDITY_COLUMN,
    RulePredicates,
    load_validated_referrals,
)
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.schema import (
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENTS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    STATUSES,
)


@dataclass
class Case:
    fires: str
    referral: dict = field(default_factory=dict)
    payment: dict = field(default_factory=dict)
    member: dict = field(default_factory=dict)
    log: dict = field(default_factory=dict)


PENDING = {"user_referral_status_id": "1", "referral_reward_id": None}

CASES = {
    "unchanged": Case("valid_rewarded"),
    "status in capitals": Case(
        "valid_rewarded", referral={"user_referral_status_id": " 5.0 "}
    ),
    "failed": Case("reward_without_success", referral={"user_referral_status_id": "3"}),
    "no transaction": Case(
        "reward_without_transaction", referral={"transaction_id": ""}
    ),
    "placeholder transaction": Case("", referral={"transaction_id": "null"}),
    "payment pending": Case("", payment={"transaction_status": "PENDING"}),
    "renewal": Case("", payment={"transaction_type": "RENEWAL"}),
    "paid at the same moment": Case(
        "", payment={"transaction_at": "2024-05-10T03:00:00Z"}
    ),
    "paid before": Case(
        "transaction_before_referral",
        payment={"transaction_at": "2024-05-10T02:59:59Z"},
    ),
    "paid next local month": Case(
        "", payment={"transaction_at": "2024-05-31T17:00:00Z"}
    ),
    "paid a year later": Case("", payment={"transaction_at": "2025-05-10T05:00:00Z"}),
    "expires at as-of": Case(
        "", member={"membership_expired_date": "2024-07-15", "timezone_homeclub": "UTC"}
    ),
    "member deleted": Case("", member={"is_deleted": "yes"}),
    "deletion unreadable": Case("", member={"is_deleted": "unknown"}),
    "not granted": Case("", log={"is_reward_granted": "FALSE"}),
    "reward with a unit": Case(
        "paid_without_reward success_without_reward",
        referral={"referral_reward_id": "2"},
    ),
    "reward of zero": Case(
        "success_without_reward", referral={"referral_reward_id": "3"}
    ),
    "negative reward": Case("", referral={"referral_reward_id": "4"}),
    "unknown status": Case("", referral={"user_referral_status_id": "99"}),
    "unknown referrer": Case("", referral={"referrer_id": "nobody"}),
    "misspelled zone": Case("", member={"timezone_homeclub": "Asia/Jakrta"}),
    "pending and unpaid": Case(
        "valid_unrewarded", referral={**PENDING, "transaction_id": None}
    ),
    "pending but paid": Case("valid_unrewarded paid_without_reward", referral=PENDING),
    "pending with zero": Case("", referral={**PENDING, "referral_reward_id": "3"}),
    "paid a zone further west": Case(
        "transaction_before_referral",
        member={"timezone_homeclub": "Asia/Makassar"},
        payment={"transaction_at": "2024-05-10T03:00:01Z"},
    ),
    "granted across midnight": Case(
        "transaction_before_referral",
        referral={"referral_at": "2024-05-10T16:59:00Z"},
        log={"created_at": "2024-05-10T17:01:00Z"},
    ),
    "lead": Case("valid_rewarded", referral={"referral_source": "Lead"}),
    "lead in lower case": Case("valid_rewarded", referral={"referral_source": "lead"}),
}


@pytest.fixture(scope="module")
def judged(spark, tmp_path_factory):
    indexed_cases = list(enumerate(CASES.items()))
    rows_by_table = {
        REFERRALS: [
            tables.referral(name, **case.referral) for name, case in CASES.items()
        ],
        PAYMENTS: [
            tables.payment(name, **case.payment) for name, case in CASES.items()
        ],
        MEMBER_LOGS: [
            tables.member(log_id, name, **case.member)
            for log_id, (name, case) in indexed_cases
        ],
        REWARD_LOGS: [
            tables.reward_log(log_id, name, **case.log)
            for log_id, (name, case) in indexed_cases
        ],
        LEAD_LOGS: [tables.lead(log_id, name) for log_id, (name, _) in indexed_cases],
        STATUSES: tables.STATUS_ROWS,
        REWARDS: tables.REWARD_ROWS,
    }
    data_dir = tables.write_tables(tmp_path_factory.mktemp("cases"), rows_by_table)

    @cache
    def validate(config=DEFAULT_CONFIG, as_of=DEFAULT_AS_OF):
        return rows_by_key(
            load_validated_referrals(
                spark, data_dir, as_of, config, with_category=True
            ),
            "referral_id",
        )

    return validate


@pytest.mark.parametrize("name", CASES)
def test_triggers_expected_rules(judged, name):
    row, expected = judged()[name], CASES[name].fires
    assert [
        rule for rule in RulePredicates.of(DEFAULT_AS_OF).rules().names if row[rule]
    ] == expected.split()
    assert row[VALIDITY_COLUMN] is (expected in ("valid_rewarded", "valid_unrewarded"))


@pytest.mark.parametrize(
    ("correction", "name", "column", "before", "after"),
    [
        (
            "real_nulls",
            "placeholder transaction",
            "reward_without_transaction",
            False,
            True,
        ),
        ("reward_units", "reward with a unit", VALIDITY_COLUMN, False, True),
        (
            "fallback_zones",
            "unknown referrer",
            "referral_at",
            None,
            datetime(2024, 5, 10, 10),
        ),
        ("true_time_order", "paid a zone further west", VALIDITY_COLUMN, False, True),
        ("granted_only", "not granted", "num_reward_days", 2, None),
    ],
)
def test_corrections_apply_individually_and_combined(
    judged, correction, name, column, before, after
):
    assert judged()[name][column] == before
    assert judged(CorrectionConfig(**{correction: True}))[name][column] == after
    assert judged(CORRECTED_CONFIG)[name][column] == after


def test_referral_becomes_invalid_when_membership_expires(judged):
    assert judged(as_of=datetime(2025, 1, 1, 6, 59))["unchanged"][VALIDITY_COLUMN]
    assert not judged(as_of=datetime(2025, 1, 1, 7))["unchanged"][VALIDITY_COLUMN]


def test_reward_days_use_local_calendar_dates(judged):
    assert judged()["granted across midnight"]["num_reward_days"] == 1


def test_lead_category_requires_exact_source_match(judged):
    sources = {
        name: (row["referral_source"], row["referral_source_category"])
        for name, row in judged().items()
    }
    assert sources["unchanged"] == ("User Sign Up", "Online")
    assert sources["lead"] == ("Lead", "Offline")
    assert sources["lead in lower case"] == ("Lead", None)
    assert judged()["unchanged"]["lead_log_id"] is None


def test_duplicate_payment_duplicates_referral_row(spark, tmp_path):
    rows_by_table = {
        REFERRALS: [tables.referral()],
        PAYMENTS: [tables.payment(), tables.payment()],
    }
    assert (
        report.enrich_referrals(
            spark, tables.write_tables(tmp_path, rows_by_table)
        ).count()
        == 2
    )


def test_selects_latest_record_from_history_tables(spark, tmp_path):
    rows_by_table = {
        REWARD_LOGS: [
            tables.reward_log(1, "fraction", created_at="2024-05-01T00:00:03.25Z"),
            tables.reward_log(2, "fraction", created_at="2024-05-01T00:00:03Z"),
            tables.reward_log(3, "fraction", created_at="soon"),
            tables.reward_log(5, "tie", created_at="2024-05-01T07:00:00+07:00"),
            tables.reward_log(4, "tie", created_at="2024-05-01"),
            tables.reward_log(6, ""),
        ],
        LEAD_LOGS: [
            tables.lead(
                1, created_at="2024-05-01T03:00:00Z", timezone_location="Asia/Jayapura"
            ),
            tables.lead(2, created_at="2024-05-01T04:00:00Z"),
        ],
        MEMBER_LOGS: [
            tables.member(1),
            tables.member(2, membership_expired_date="2024-06-01"),
        ],
    }
    data_dir = tables.write_tables(tmp_path, rows_by_table)
    assert sorted_rows(
        report.latest_referral_log(spark, data_dir).select("referral_log_id")
    ) == [(1,), (5,)]
    assert sorted_rows(report.latest_lead(spark, data_dir).select("lead_log_id")) == [
        (1,)
    ]
    assert sorted_rows(
        report.latest_membership(spark, data_dir).select("user_log_id")
    ) == [(1,)]
