"""Verdict analysis tests with hand-computed results, using a few referrals that each differ in one respect."""

from __future__ import annotations

import hashlib
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows_by_key
from tests.tables import timestamp_after, member, payment, referral, reward_log
from vouchlens import streaming
from vouchlens.plans import verdicts
from vouchlens.plans.report.readings import CORRECTIONS, CorrectionConfig
from vouchlens.plans.report.validation import VALIDITY_COLUMN, load_validated_referrals
from vouchlens.plans.verdicts.corrections import validate_per_config
from vouchlens.plans.vocabulary import DEFAULT_AS_OF
from vouchlens.sources.catalog import read_raw_catalog
from vouchlens.sources.schema import MEMBER_LOGS, PAYMENTS, REFERRALS, REWARD_LOGS

PENDING = {"user_referral_status_id": "1"}
DECLINED = {"transaction_status": "DECLINED"}
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def build_scenarios(**changes: dict) -> dict:
    """Build a referral with a valid 10-day reward, plus its log, member and payment, using each scenario's overrides."""
    tables = {REFERRALS: [], REWARD_LOGS: [], MEMBER_LOGS: [], PAYMENTS: []}
    for row_id, (key, overrides) in enumerate(changes.items()):
        overrides = {
            **overrides,
            "user_id": overrides.get("referrer_id", f"member-{key}"),
        }
        for rows, row in zip(
            tables.values(),
            [referral(key), reward_log(row_id, key), member(row_id, key), payment(key)],
        ):
            rows.append(
                {name: overrides.get(name, value) for name, value in row.items()}
            )
    return tables


def with_declined_second_payment(tables: dict, key: str) -> dict:
    return {**tables, PAYMENTS: [*tables[PAYMENTS], payment(key, **DECLINED)]}


def test_rule_combinations_group_by_set_of_matching_rules(run):
    tables = build_scenarios(
        a={}, b={}, c={**PENDING, "transaction_at": timestamp_after(hours=-1)}
    )
    assert run(
        verdicts.rule_combinations, with_declined_second_payment(tables, "a")
    ) == [
        ("none", False, 1, 1, 0.25),
        ("reward_without_success,transaction_before_referral", False, 1, 1, 0.25),
        ("valid_rewarded", True, 2, 2, 0.5),
    ]


def test_sole_failure_count_excludes_rows_failing_other_conditions(run):
    tables = build_scenarios(
        a={},
        b=DECLINED,
        c={**DECLINED, "is_deleted": "y"},
        unrewarded={"referral_reward_id": None},
    )
    rows = {
        condition_no: counts
        for condition_no, *counts in run(verdicts.rewarded_condition_failures, tables)
    }
    assert [rows[condition_no] for condition_no in (2, 3, 9, 10)] == [
        [0, 0, 3],
        [2, 1, 1],
        [1, 0, 1],
        [0, 0, 1],
    ]


def test_data_dictionary_check_counts_every_row_with_duplicate_key(run):
    tables = build_scenarios(
        twice={},
        early={"created_at": timestamp_after(days=-1)},
        nowhere={"timezone_homeclub": "Asia/Jakrta"},
    )
    tables[REFERRALS].append(referral("alone", user_referral_status_id="99"))
    rows = run(
        verdicts.report_dictionary_check, with_declined_second_payment(tables, "twice")
    )
    assert {name: failed for name, checked, failed in rows if checked == 5} == {
        "details_id_null": 1,
        "details_id_repeated": 2,
        "referral_at_null": 2,
        "referral_id_repeated": 2,
        "referrer_unknown": 1,
        "reward_days_negative": 1,
        "status_null": 1,
    }


CORRECTABLE_SCENARIOS = build_scenarios(
    sound={},
    placeholder={"transaction_id": "null"},
    units={"referral_reward_id": "2"},
    units_while_pending={"referral_reward_id": "2", **PENDING, **DECLINED},
    no_zone={
        "referral_reward_id": None,
        **PENDING,
        "timezone_homeclub": None,
        "transaction_at": timestamp_after(hours=-1),
    },
    east={
        "transaction_at": timestamp_after(minutes=-30),
        "timezone_transaction": "Asia/Makassar",
    },
    west={
        "transaction_at": timestamp_after(minutes=30),
        "timezone_homeclub": "Asia/Makassar",
    },
)


def test_each_correction_flips_only_affected_verdicts(run):
    """Both the time zone fallback and the UTC comparison independently detect the early payment in `no_zone`."""
    assert run(verdicts.correction_impact, CORRECTABLE_SCENARIOS) == [
        (1, 5, 0, 1, 4),
        (2, 5, 1, 1, 5),
        (3, 5, 0, 1, 4),
        (4, 5, 1, 2, 4),
        (5, 5, 0, 0, 5),
    ]


def test_null_placeholder_causes_join_fanout_only_with_default_config(run):
    tables = {
        **CORRECTABLE_SCENARIOS,
        PAYMENTS: [*CORRECTABLE_SCENARIOS[PAYMENTS], payment(transaction_id="null")],
    }
    assert run(verdicts.preset_verdict_diff, tables) == [
        ("east", True, False, 1, 1),
        ("no_zone", True, False, 1, 1),
        ("placeholder", True, False, 2, 1),
        ("units", False, True, 1, 1),
        ("units_while_pending", True, False, 1, 1),
        ("west", False, True, 1, 1),
    ]


def test_single_join_verdicts_match_separate_reports(spark, odd_dir):
    configs = {name: CorrectionConfig(**{name: True}) for name in CORRECTIONS}
    combined_rows = rows_by_key(
        validate_per_config(read_raw_catalog(spark, odd_dir), configs, DEFAULT_AS_OF),
        "referral_id",
    )
    for name, config in configs.items():
        expected_df = (
            load_validated_referrals(spark, odd_dir, reading=config)
            .groupBy("referral_id")
            .agg(F.bool_and(VALIDITY_COLUMN))
        )
        assert {key: row[name] for key, row in combined_rows.items()} == dict(
            expected_df.collect()
        )


def test_referral_becomes_invalid_exactly_at_membership_expiry(run):
    expiries = {
        "at": "2024-08-15T00:00:00+07:00",
        "just_after": "2024-08-15T00:00:01+07:00",
        "far": "2030-01-01",
    }
    rows = run(
        verdicts.verdict_expiry_outlook,
        build_scenarios(
            **{k: {"membership_expired_date": v} for k, v in expiries.items()}
        ),
    )
    assert rows[:3] == [
        (date(2024, 7, 15), 3, 0, 0),
        (date(2024, 8, 15), 2, 1, 1),
        (date(2024, 9, 15), 1, 2, 1),
    ]
    assert rows[-1] == (date(2025, 7, 15), 1, 2, 0)


@pytest.mark.parametrize(
    ("valid_elsewhere", "expected"), [(3, [("referrer_homeclub=EAST", 5, 3)]), (2, [])]
)
def test_minimum_lift_threshold_is_inclusive(run, valid_elsewhere, expected):
    east = {
        f"east{n}": {"homeclub": "EAST", **(PENDING if n < 3 else {})} for n in range(5)
    }
    north = {f"north{n}": PENDING if n < 2 else {} for n in range(2 + valid_elsewhere)}
    rows = run(verdicts.invalid_patterns, build_scenarios(**east, **north))
    assert [
        (pattern, total, invalid)
        for pattern, item_count, total, invalid, _ in rows
        if item_count == 1
    ] == expected
    assert [row[-1] for row in rows] == [pytest.approx(1.2)] * 32 * len(expected)


def test_rollup_counts_distinct_referrers_across_months(run):
    tables = build_scenarios(
        a={"referrer_id": "m"},
        b={"referrer_id": "m", "referral_at": "2024-05-31T17:00:00Z"},
        c={},
    )
    rows = run(
        verdicts.validity_rollup,
        tables,
        "total_level",
        "referral_month",
        "row_count",
        "invalid_rows",
        "referrer_count",
    )
    assert [row for row in rows if row[0] in (0, 7)] == [
        (0, MAY, 2, 0, 2),
        (0, JUNE, 1, 1, 1),
        (7, None, 3, 1, 2),
    ]


def test_top_invalid_referrers_breaks_ties_by_fewest_total_referrals(run):
    tables = build_scenarios(
        a={"referrer_id": "busy", **PENDING},
        b={"referrer_id": "busy"},
        c={"referrer_id": "rare"},
        d={},
    )
    assert run(
        verdicts.top_invalid_referrers, with_declined_second_payment(tables, "c")
    ) == [
        ("NORTH PARK", 1, "rare", 1, 1),
        ("NORTH PARK", 2, "busy", 2, 1),
    ]


def test_liability_deduplicates_grants_and_accumulates_by_local_month(run):
    june = {"created_at": "2024-05-31T17:00:00Z", "referral_reward_id": "5", **PENDING}
    tables = build_scenarios(
        a={},
        b={"referral_reward_id": "2"},
        c=june,
        d={"is_reward_granted": "no"},
        e={"referral_reward_id": "4"},
    )
    assert run(
        verdicts.reward_liability, with_declined_second_payment(tables, "a")
    ) == [
        ("NORTH PARK", MAY, 2, 20, 10, 10),
        ("NORTH PARK", JUNE, 1, 3, 3, 13),
    ]


def test_percentiles_use_nearest_rank_method(run):
    tables = build_scenarios(
        **{
            f"r{days}": {"created_at": timestamp_after(days=days)}
            for days in (-1, 2, 3, 4, 5, 6, 7, 8, 9, 57)
        }
    )
    assert run(verdicts.reward_delay_percentiles, tables) == [
        ("NORTH PARK", "Online", 10, 5, 9, 57, 10.0, 57)
    ]


def test_audit_sample_is_reproducible(run):
    tables = build_scenarios(**dict.fromkeys("abcde", {}), z=PENDING)
    first, second, *_ = sorted(
        "abcde", key=lambda key: hashlib.sha256(f"audit:{key}".encode()).digest()
    )
    assert run(
        partial(verdicts.audit_sample, size=2),
        tables,
        "is_valid",
        "draw_no",
        "referral_id",
        "weight",
    ) == [
        (False, 1, "z", 1.0),
        (True, 1, first, 2.5),
        (True, 2, second, 2.5),
    ]


def test_alert_reports_first_rejecting_rule(run):
    tables = build_scenarios(
        sound={},
        twice={},
        both={**PENDING, "transaction_at": timestamp_after(hours=-1)},
    )
    assert run(
        streaming.stream_referral_validation,
        with_declined_second_payment(tables, "twice"),
    ) == [
        ("both", "member-both", "reward_without_success", 1),
        ("twice", "member-twice", "no_valid_rule", 1),
    ]
