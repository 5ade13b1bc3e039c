"""Edge cases with hand-computed expected results, to catch bugs that a query and its reference SQL could share."""

from __future__ import annotations

from datetime import date

from tests.tables import timestamp_after, lead, member, payment, referral, reward_log
from vouchlens.plans import maintenance, profiling, programme, quality
from vouchlens.sources.schema import (
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENT_FILES,
    PAYMENTS,
    REFERRAL_UPDATES,
    REFERRALS,
    REWARD_LOGS,
)


def test_unparseable_join_key_counts_as_unmatched_not_missing(run):
    ids = ["1", "2.0", "#2", "99", "null", None]
    referrals = [
        referral(str(n), referral_reward_id=value) for n, value in enumerate(ids)
    ]
    assert ("reward", 6, 2, 2, 2, 4) in run(
        quality.join_coverage, {REFERRALS: referrals}
    )


def test_dst_end_reverses_local_time_order_within_one_timezone(run):
    zone = "Australia/Adelaide"
    tables = {
        REFERRALS: [referral(referral_at="2024-04-06T16:15:00Z")],
        PAYMENTS: [
            payment(transaction_at="2024-04-06T16:45:00Z", timezone_transaction=zone)
        ],
        MEMBER_LOGS: [member(1, timezone_homeclub=zone)],
    }
    assert run(
        quality.clock_order_reversals, tables, "true_gap_ms", "local_gap_ms"
    ) == [(1_800_000, -1_800_000)]


def test_lateness_is_measured_against_max_prior_event_time(run):
    seconds = [100, 40, 39.5, 200, 200]
    logs = [
        reward_log(n, str(n), created_at=timestamp_after(seconds=second))
        for n, second in enumerate(seconds)
    ]
    assert run(
        quality.log_arrival_lateness,
        {REWARD_LOGS: logs * 2},
        "band",
        "row_count",
        "max_late_seconds",
    ) == [
        ("hour", 1, 60),
        ("minute", 1, 60),
        ("on_time", 3, 0),
    ]


def test_payment_csv_columns_map_to_first_matching_header(run):
    text = '\N{BYTE ORDER MARK}\r\nTransaction_Type,till,transaction_id,TRANSACTION_ID\r\n\n"x, ,a,b\nnull\n,,c,d,e'
    tables = {PAYMENT_FILES: [{"file_name": "f", "csv_text": text}]}
    assert run(
        quality.csv_scan_by_header,
        tables,
        "record_no",
        "transaction_id",
        "transaction_type",
    ) == [
        (1, "a", '"x'),
        (2, None, "null"),
        (3, "c", None),
    ]
    missing_columns = (
        "timezone_transaction,transaction_at,transaction_location,transaction_status"
    )
    assert run(quality.csv_file_audit, tables) == [
        ("f", 3, 1, 1, missing_columns, 1, "bad_header")
    ]


def test_drift_deduplicates_updates_and_groups_missing_values(run):
    base = [
        referral(str(n), referral_source=source)
        for n, source in enumerate(["Lead", "Lead", "Lead", "null"])
    ]
    updates = [referral(update_id=1, referral_source="Kiosk")] * 3 + [
        referral(update_id=2, referral_source="")
    ]
    drift = run(profiling.profile_drift, {REFERRALS: base, REFERRAL_UPDATES: updates})
    assert ("referral_source", 0.25, 0.5, 1, 0.75) in drift


def test_payment_match_picks_nearest_unclaimed_and_earliest_on_tie(run):
    offsets = {
        "claimed": 0,
        "later": 120,
        "earlier-2": -120,
        "earlier-1": -120,
        "too early": -120.001,
    }
    tables = {
        REFERRALS: [
            referral(referral_source="Draft Transaction", transaction_id="null"),
            referral("claimed"),
        ],
        MEMBER_LOGS: [member(1, homeclub=" north Park")],
        PAYMENTS: [
            payment(key, transaction_at=timestamp_after(seconds=offset))
            for key, offset in offsets.items()
        ],
    }
    assert run(programme.payment_match_candidates, tables) == [
        ("a", "payment-earlier-1", -120_000)
    ]


def test_conversion_uses_first_new_payment_strictly_after_referral(run):
    payments = [
        payment(transaction_at=timestamp_after(hours=hour)) for hour in (0, 168, 400)
    ]
    tables = {
        REFERRALS: [referral(), referral("b")],
        PAYMENTS: [*payments, payment(transaction_type="RENEWAL")],
    }
    assert run(programme.cohort_conversion, tables) == [
        (date(2024, 5, 1), 1, 2, 1, 1, 0.5)
    ]


def test_lead_status_duration_starts_at_first_consecutive_row(run):
    history = [(0, "Enquiry"), (5, " enquiry"), (6, "null"), (8, "Won"), (8, "Lost")]
    leads = [
        lead(n, created_at=timestamp_after(hours=hour), current_status=status)
        for n, (hour, status) in enumerate(history)
    ]
    assert run(programme.lead_status_transitions, {LEAD_LOGS: leads}) == [
        ("enquiry", "won", 1, 1, 8.0),
        ("won", "lost", 1, 1, 0.0),
    ]


def test_owed_rewards_exclude_previously_granted_rewards(run):
    reward_ids = {
        "unassigned": None,
        "granted without id": None,
        "worthless": "3",
        "unknown": "#2",
    }
    keys = ["settled", "ungranted", "reversed", "refunded", "paid again", *reward_ids]
    refund = {
        "transaction_status": "REFUNDED",
        "transaction_at": timestamp_after(days=9),
    }
    tables = {
        REFERRALS: [
            referral(key, referral_reward_id=reward_ids.get(key, "1")) for key in keys
        ],
        MEMBER_LOGS: [member(n, key) for n, key in enumerate(keys)],
        PAYMENTS: [
            *map(payment, keys),
            payment("refunded", **refund),
            payment("paid again", **refund),
            payment("paid again", transaction_at=timestamp_after(days=10)),
        ],
        REWARD_LOGS: [
            *(
                reward_log(n, key)
                for n, key in enumerate(["settled", "granted without id", "reversed"])
            ),
            reward_log(8, "ungranted", is_reward_granted="false"),
            reward_log(9, "reversed", is_reward_granted="false"),
        ],
    }
    assert run(
        programme.owed_rewards, tables, "referral_id", "missing_step", "days_waiting"
    ) == [
        ("paid again", "grant", 65),
        ("unassigned", "assignment", 65),
        ("ungranted", "grant", 65),
        ("unknown", "reward_value", 65),
        ("worthless", "reward_value", 65),
    ]


def test_active_grant_is_flagged_when_either_payment_is_refunded_and_not_repaid(run):
    source_payments = {
        "both": "both",
        "taken back": "taken back",
        "paid again": "paid again",
        "named": "sound",
        "sound": "other",
    }
    refund = {
        "transaction_status": "refunded",
        "transaction_at": timestamp_after(days=9),
    }
    tables = {
        REFERRALS: [referral(key) for key in source_payments],
        PAYMENTS: [
            *map(payment, source_payments),
            *(
                payment(key, **refund)
                for key in ("both", "taken back", "paid again", "named", "other")
            ),
            payment("paid again", transaction_at=timestamp_after(days=10)),
        ],
        REWARD_LOGS: [
            *(
                reward_log(
                    n, key, source_transaction_id=f"payment-{source_payments[key]}"
                )
                for n, key in enumerate(source_payments)
            ),
            reward_log(9, "taken back", is_reward_granted="false"),
        ],
    }
    assert run(
        programme.refunded_rewards, tables, "referral_id", "refunded_payment"
    ) == [
        ("both", "both"),
        ("named", "named"),
        ("sound", "cited"),
    ]


def test_upsert_applies_tied_updates_and_ignores_stale_updates(run):
    updates = [
        referral("tied", update_id=1),
        referral("stale", update_id=2, updated_at="2024-05-11T09:59:59+07:00"),
        referral("undated", update_id=3, updated_at="soon"),
        referral("new", update_id=4, updated_at=None),
        referral("new", update_id=5, updated_at="soon"),
        referral("null", update_id=6),
    ]
    tables = {
        REFERRALS: [referral("tied"), referral("stale"), referral("undated")],
        REFERRAL_UPDATES: updates,
    }
    assert run(
        maintenance.referral_upsert, tables, "referral_id", "update_id", "action"
    ) == [
        ("new", 5, "inserted"),
        ("stale", None, "kept"),
        ("tied", 1, "updated"),
        ("undated", None, "kept"),
    ]


def test_reverting_to_earlier_values_creates_new_version(run):
    changes = [
        {},
        {"is_deleted": "NO"},
        {"homeclub": "null"},
        {"homeclub": ""},
        {"homeclub": None},
        {},
    ]
    snapshots = [member(10 * n, **change) for n, change in enumerate(changes)]
    columns = ("version_no", "from_id", "to_id", "snapshot_count", "is_current")
    assert run(maintenance.membership_versions, {MEMBER_LOGS: snapshots}, *columns) == [
        (1, 0, 20, 2, False),
        (2, 20, 50, 3, False),
        (3, 50, None, 1, True),
    ]
