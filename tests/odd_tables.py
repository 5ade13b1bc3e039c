"""Small edge-case tables that still satisfy their key constraints. All values, valid or malformed, are synthetic.

Keys are skewed, with a third of each table sharing one key, and missing keys appear on both sides of every join.
Timestamps are drawn from a coarse grid so that ties and exact boundary values are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.tables import REWARD_ROWS, STATUS_ROWS
from vouchlens.sources.schema import (
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENT_FILES,
    PAYMENTS,
    REFERRAL_UPDATES,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    STATUSES,
    Table,
)

MISSING = [None, "", "null"]
NAMES = [
    "ann lee",
    " ANN  LEE ",
    'o"neil, jo',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "ÉLO-жил 森",
    "NULL",
    " ",
    '""',
    "#hash",
    "😀 smile",
    "～ wave",
]
CLUBS = ["NORTH PARK", "north park ", "DORU-MEL QUAY", "Hill, The", " "]
ZONES = ["Asia/Jakarta"] * 4 + [
    "Asia/Makassar",
    "Australia/Adelaide",
    "America/St_Johns",
    "UTC",
] * 2
BAD_ZONES = ["Asia/Jakrta", "asia/jakarta", "+07:00", " UTC"]
BAD_TIMES = [
    "2024-02-30",
    "31/05/2024 10:22",
    "2024",
    "2024-05-01T24:00:00Z",
    "2024-05-01Z",
    "2024-05-01\n",
]
FLAGS = ["TRUE", "true", "false", "FALSE", " y ", "0", "unknown"]
SOURCES = ["User Sign Up", "Draft Transaction", "Lead"] * 4 + ["lead", "Lead ", "Kiosk"]

# Month end, DST transitions in St John's and Adelaide, the start of a delivery, and a week before the as-of date.
BASE_TIMESTAMPS = [
    datetime(2024, 2, 29, 17),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 6, 16, 30),
    datetime(2024, 7, 1),
    datetime(2024, 7, 8),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, 0, -2, 1, 2, -30, 30, 60, 1440, 7 * 1440, 31 * 1440)
]


class _ValueGenerator(random.Random):
    def pick(self, values: list) -> str | None:
        return self.choice(MISSING if self.random() < 0.08 else values)

    def key(self, prefix: str, cardinality: int) -> str | None:
        return self.pick(
            [f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(cardinality)}"]
        )

    def zone(self) -> str | None:
        return self.pick(ZONES * 3 + BAD_ZONES)

    def time(self) -> str | None:
        if self.random() < 0.04:
            return self.choice(BAD_TIMES)
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 0, 1, -1, 250_000]))
        timestamp = self.choice(BASE_TIMESTAMPS) + self.choice(TIME_OFFSETS) + jitter
        east_of_utc = timestamp + timedelta(hours=7)
        west_of_utc = timestamp - timedelta(hours=3, minutes=30)
        iso_string = timestamp.isoformat()
        variants = [
            f"{iso_string}Z",
            f" {iso_string} ",
            str(timestamp),
            f"{east_of_utc.isoformat()}+07:00",
            f"{west_of_utc}-03:30",
        ]
        return self.pick([*variants, str(timestamp.date())])

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        return [
            {id_column: 3_000_000_000 + 7 * index, **row}
            for index, row in enumerate(rows)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def referral(self, key: str | None) -> dict:
        return {
            "referral_id": key,
            "referral_at": self.time(),
            "referee_id": self.key(self.choice("LU"), 60),
            "referee_name": self.pick(NAMES),
            "referee_phone": self.key("P", 900),
            "referral_reward_id": self.choice(
                [*MISSING * 2, "1", "1", "1", "2.0", " 3 ", "4", "5", "6", "#2", "99"]
            ),
            "referral_source": self.pick(SOURCES),
            "referrer_id": self.key("U", 60),
            "transaction_id": (
                self.key("T", 150) if self.random() < 0.8 else self.choice(MISSING)
            ),
            "updated_at": self.time(),
            "user_referral_status_id": self.pick(
                ["1", "2", "2", "+2", "3.9", "4", "5", "6", "4294967298"]
            ),
        }

    def reward_log(self) -> dict:
        return {
            "user_referral_id": self.key("R", 420),
            "source_transaction_id": self.key("T", 3),
            "created_at": self.time(),
            "is_reward_granted": self.pick([*FLAGS, "t", "YES"]),
        }

    def member(self) -> dict:
        return {
            "user_id": self.key("U", 50),
            "name": self.pick(NAMES[:5]),
            "phone_number": self.key("P", 3),
            "homeclub": self.pick(CLUBS),
            "timezone_homeclub": self.zone(),
            "membership_expired_date": self.pick(
                ["2024-07-15", "2024-10-15", "2025-01-15", "lifetime"]
            ),
            "is_deleted": self.pick([*FLAGS, *["false"] * 10]),
        }

    def lead(self) -> dict:
        return {
            "lead_id": self.key("L", 50),
            "source_category": self.pick(["Online", "offline", "walk in"]),
            "created_at": self.time(),
            "preferred_location": self.pick(CLUBS),
            "timezone_location": self.zone(),
            "current_status": self.pick(["Enquiry", "enquiry ", "Won", "WON", "Lost"]),
        }

    def payment(self) -> dict:
        return {
            "transaction_id": (
                self.choice(MISSING)
                if self.random() < 0.02
                else f"T{self.randrange(220)}"
            ),
            "transaction_status": self.pick(
                ["PAID", "PAID", "PAID", "paid", "PAID ", "PENDING"]
            ),
            "transaction_at": self.time(),
            "transaction_location": self.pick(CLUBS),
            "timezone_transaction": self.zone(),
            "transaction_type": self.pick(["NEW", "NEW", "new", "RENEWAL"]),
        }

    def till_file(self) -> str:
        header = self.sample(list(PAYMENTS.columns), self.choice([5, 6, 6, 6, 6]))
        header += self.choice([[], [], ["till_no"], ["transaction_id"], [""]])
        lines = [self.choice([str.lower, str.upper])(",".join(header))]
        for _ in range(self.randrange(8)):
            record = self.payment()
            fields = [record.get(name) or "" for name in header]
            lines.append(
                ",".join(self.choice([fields] * 5 + [fields[:3], [*fields, '"x'], []]))
            )
        line_ending = self.choice(["\n", "\r\n"])
        return (
            self.choice(["", "\ufeff", line_ending])
            + line_ending.join(lines)
            + self.choice(["", line_ending])
        )


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    generator = _ValueGenerator(seed)
    snapshots = [
        row
        for _ in range(130)
        for row in [generator.member()] * generator.randint(1, 3)
    ]
    updates = [generator.referral(generator.key("R", 480)) for _ in range(150)]
    csv_texts = [
        None,
        "",
        "\n\r\n",
        "\ufeff",
        *(generator.till_file() for _ in range(30)),
    ]
    tables = {
        REFERRALS: [
            generator.referral(key)
            for key in ["null", *(f"R{index}" for index in range(400))]
        ],
        REWARD_LOGS: generator.with_copies(
            generator.numbered("id", [generator.reward_log() for _ in range(1200)])
        ),
        MEMBER_LOGS: generator.numbered("id", snapshots),
        LEAD_LOGS: generator.numbered("id", [generator.lead() for _ in range(250)]),
        PAYMENTS: generator.with_copies([generator.payment() for _ in range(350)]),
        STATUSES: [
            *STATUS_ROWS,
            {"id": "6", "description": "null", "created_at": "never"},
        ],
        REWARDS: [
            *REWARD_ROWS,
            {
                "id": "5.0",
                "reward_value": " +8 ",
                "created_at": "",
                "reward_type": "2.50",
            },
        ],
        REFERRAL_UPDATES: generator.with_copies(
            generator.numbered("update_id", updates)
        ),
        PAYMENT_FILES: [
            {"file_name": f"till-{index}.csv", "csv_text": text}
            for index, text in enumerate(csv_texts)
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
