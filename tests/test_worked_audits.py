"""Test edge cases of the loading, audit, fraud and programme queries against hand-computed results."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import cache

from tests.tables import (
    START,
    timestamp_after,
    lead,
    member,
    payment,
    referral,
    reward_log,
)
from vouchlens import streaming
from vouchlens.plans import fraud, profiling, programme, quality, report
from vouchlens.sources.schema import (
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENTS,
    REFERRAL_UPDATES,
    REFERRALS,
    REWARD_LOGS,
)


def filter_by_prefix(rows: list[tuple], *prefix: object) -> list[tuple]:
    """Return the rows that start with the given prefix, with the prefix removed."""
    return [row[len(prefix) :] for row in rows if row[: len(prefix)] == prefix]


def test_payment_local_time_applies_dst_and_is_null_for_invalid_timezone(run):
    sydney = {
        "transaction_at": "2024-01-10",
        "timezone_transaction": "Australia/Sydney",
        "transaction_status": "null",
    }
    payments = [payment(**sydney), payment(timezone_transaction="Asia/Jakrta")]
    assert run(
        report.conform_payments,
        {PAYMENTS: payments},
        "transaction_status",
        "transaction_instant",
        "transaction_at",
    ) == [
        ("Null", datetime(2024, 1, 10), datetime(2024, 1, 10, 11)),
        ("Paid", datetime(2024, 5, 10, 5), None),
    ]


def test_values_lost_in_type_conversion_are_counted_under_one_reason(run):
    payments = [
        payment(transaction_at=time)
        for time in (None, "", "null", "soon", "2024-02-30", "2024-02-29")
    ]
    rows = run(
        report.conform_tables,
        {PAYMENTS: [*payments, payment(timezone_transaction=None)]},
    )
    assert filter_by_prefix(rows, "paid_transactions", "transaction_at") == [
        (7, 3, 2, 1, 1)
    ]


def test_control_totals_count_code_points_and_distinguish_placeholder_from_null(run):
    names = [None, "", "null", ' a,"🙂"\n']
    rows = run(
        report.load_catalog,
        {MEMBER_LOGS: [member(i, name=name) for i, name in enumerate(names)]},
    )
    assert filter_by_prefix(rows, "user_logs", "name") == [(4, 2, 1, 11, 7)]


def test_top_values_are_limited_to_ten_with_ties_broken_by_code_point(run):
    clubs = ["z", "z", "null", "null", "null", *"ABCDEFGHabc"]
    rows = run(
        profiling.column_top_values,
        {MEMBER_LOGS: [member(i, homeclub=club) for i, club in enumerate(clubs)]},
    )
    top_values = filter_by_prefix(rows, "user_logs", "homeclub")
    assert (top_values[0], top_values[-1]) == (
        (1, "z", 2, 2 / 16),
        (10, "a", 1, 1 / 16),
    )


def test_format_pattern_can_match_parseable_and_unparseable_values(run):
    times = ["2024-02-30", "2024-02-29", "null", "", "Éa 1"]
    rows = run(
        profiling.column_format_patterns,
        {PAYMENTS: [payment(transaction_at=time) for time in times]},
    )
    assert filter_by_prefix(rows, "paid_transactions", "transaction_at") == [
        ("9999-99-99", 2, 1, "2024-02-29"),
        ("aaaa", 1, 1, "null"),
        ("Éa 9", 1, 1, "Éa 1"),
    ]


def test_most_common_club_timezone_breaks_ties_alphabetically(run):
    rows_by_table = {
        MEMBER_LOGS: [
            member(1, homeclub=" north park", timezone_homeclub="Asia/Makassar"),
            member(2, timezone_homeclub="null"),
        ],
        LEAD_LOGS: [lead(1, timezone_location="Asia/Makassar")],
        PAYMENTS: [payment(), payment()],
    }
    assert run(quality.club_zone_conflicts, rows_by_table) == [
        ("NORTH PARK", "Asia/Makassar", "Asia/Jakarta", 2, 4)
    ]


def test_duplicate_key_conflicts_ignore_id_and_treat_empty_as_null(run):
    names = [("a", None), ("a", ""), ("a", ""), ("b", "x"), ("b", "X"), ("c", "x")]
    snapshots = [
        *(member(i, key, name=name) for i, (key, name) in enumerate(names)),
        member(9, user_id="null"),
    ]
    assert filter_by_prefix(
        run(quality.key_uniqueness_audit, {MEMBER_LOGS: snapshots}), "user_logs"
    ) == [("user_id", 7, 1, 3, 2, 1, 3)]


def test_latest_row_ties_require_distinct_ids_at_same_timestamp(run):
    logs = [
        reward_log(1, "copy"),
        reward_log(1, "copy"),
        reward_log(2, "same"),
        reward_log(4, "torn"),
    ]
    logs += [
        reward_log(3, "same", created_at="2024-05-12T10:00:00+07:00"),
        reward_log(5, "torn", is_reward_granted="no"),
    ]
    assert filter_by_prefix(
        run(quality.latest_row_ties, {REWARD_LOGS: logs}), "user_referral_logs"
    ) == [
        ("same", 2, 3, False),
        ("torn", 2, 5, True),
    ]


def test_reward_value_is_parsed_three_ways(run):
    referrals = [
        referral("a", referral_reward_id="2.0"),
        referral("b", referral_reward_id=" 2"),
    ]
    rows = run(quality.reward_value_readings, {REFERRALS: referrals})
    assert [rows[1], rows[4]] == [
        ("2", "10 days", None, None, 10, 2),
        ("5", "3.5", 3.5, 3, 3, 0),
    ]


def test_lead_as_of_join_includes_record_at_referral_timestamp(run):
    leads = [
        lead(i, created_at=timestamp_after(seconds=offset), current_status=str(i))
        for i, offset in enumerate([-9, 0, 0, 1])
    ]
    referrals = [
        referral(referral_source="Lead"),
        referral("b", referral_source="lead", referee_id="guest-a"),
    ]
    assert run(
        programme.lead_as_of_referral, {REFERRALS: referrals, LEAD_LOGS: leads}
    ) == [("a", 2, "offline", "2", 1)]


def test_scorecard_counts_any_grant_while_funnel_requires_latest_grant_and_prior_stages(
    run,
):
    overrides_by_key = {
        "whole": {},
        "reversed": {
            "user_referral_status_id": "5",
            "referral_at": "2024-05-11T06:59:59+07:00",
        },
        "pending": {"user_referral_status_id": "1", "referral_at": "2024-05-11"},
        "unpaid": {"referee_id": "guest-whole"},
        "bare": {"transaction_id": "null", "referral_at": None},
    }
    rows_by_table = {
        REFERRALS: [
            referral(key, referrer_id="m", **overrides)
            for key, overrides in overrides_by_key.items()
        ],
        PAYMENTS: [payment(key) for key in ("whole", "whole", "reversed", "pending")],
        REWARD_LOGS: [
            *(
                reward_log(i, key)
                for i, key in enumerate(["whole", "whole", "reversed", "unpaid"])
            ),
            reward_log(9, "reversed", is_reward_granted="no"),
        ],
    }
    assert run(programme.referrer_scorecard, rows_by_table) == [
        ("m", 5, 4, 4, 3, 3, START, datetime(2024, 5, 11), 2)
    ]
    assert run(programme.source_funnel, rows_by_table) == [
        ("User Sign Up", "Online", 5, 4, 3, 2, 1)
    ]


def test_streamed_payments_are_deduplicated_and_counted_by_local_date(run):
    payments = [
        payment("a", transaction_at="2024-05-10T16:59:59Z", transaction_type="RENEWAL"),
        payment("a", transaction_location=" north park"),
        payment("a", transaction_status="REFUNDED"),
        payment("b", transaction_at="2024-05-10T17:00:00Z", transaction_type="UPGRADE"),
    ]
    assert filter_by_prefix(
        run(streaming.stream_club_daily_payments, {PAYMENTS: payments}), "NORTH PARK"
    ) == [
        (date(2024, 5, 10), 1, 1),
        (date(2024, 5, 11), 1, 0),
    ]


def test_sliding_window_end_is_exclusive(run):
    offsets_by_key = {"inside": [0, 1, 2, 3, 3599], "outside": [0, 1, 2, 3, 3600]}
    referrals = [
        referral(
            f"{key}{offset}",
            referrer_id=key,
            referral_at=timestamp_after(seconds=offset),
        )
        for key, offsets in offsets_by_key.items()
        for offset in offsets
    ]
    assert run(streaming.stream_referrer_velocity, {REFERRALS: referrals}) == [
        ("inside", START, START + timedelta(hours=1), 5, 5)
    ]


def test_daily_profile_groups_by_utc_date_and_counts_duplicates(run):
    late_update = referral(
        update_id=1, updated_at="2024-05-12T06:00:00+07:00", referral_reward_id="#12"
    )
    updates = [
        late_update,
        late_update,
        referral(update_id=2, referral_reward_id="null"),
        referral(update_id=3, updated_at="soon"),
    ]
    rows = run(streaming.stream_profile, {REFERRAL_UPDATES: updates})
    assert filter_by_prefix(rows, date(2024, 5, 11), "referral_reward_id") == [
        (3, 1, 2, 3)
    ]
    assert filter_by_prefix(rows, None, "updated_at") == [(1, 0, 1, 4)]


def test_fuzzy_name_matching_agrees_with_brute_force(run):
    @cache
    def levenshtein(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = random.Random(1)
    names = ["".join(rng.choices("abé🙂", k=rng.randint(1, 10))) for _ in range(400)]
    entries = sorted(
        (rng.randrange(50), f"{i:03d}", rng.choice("mmmn"), name, rng.choice("pq"))
        for i, name in enumerate(names)
    )
    expected = []
    for index, (_, key, referrer, name, phone) in enumerate(entries):
        matches = (
            entry
            for entry in entries[:index]
            if entry[2] == referrer and levenshtein(name, entry[3]) <= 2
        )
        if first_match := next(matches, None):
            expected.append(
                (
                    key,
                    referrer,
                    first_match[1],
                    levenshtein(name, first_match[3]),
                    phone == first_match[4],
                )
            )
    referrals = [
        referral(
            key,
            referral_at=timestamp_after(hours=hour),
            referrer_id=referrer,
            referee_name=f" {name.upper()}",
            referee_phone=phone,
        )
        for hour, key, referrer, name, phone in entries
    ]
    invalid_overrides = [
        {"referee_name": " "},
        {"referee_name": "a", "referral_at": "soon"},
    ]
    referrals += [
        referral(f"x{i}", referrer_id="m", **overrides)
        for i, overrides in enumerate(invalid_overrides)
    ]
    assert 100 < len(expected) < 350 and run(
        fraud.respelled_referees, {REFERRALS: referrals}
    ) == sorted(expected)
