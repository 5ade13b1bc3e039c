"""Source table definitions, shared by every job that reads, parses or profiles the programme's data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum


class ColumnKind(Enum):
    """Logical type of a raw column."""

    SERIAL = "serial"
    TEXT = "text"
    TIME = "time"
    INTEGER = "integer"
    FLAG = "flag"


# Logical types that arrive as strings and may fail to parse.
PARSED_KINDS = (ColumnKind.TIME, ColumnKind.INTEGER, ColumnKind.FLAG)


@dataclass(frozen=True, eq=False)
class Table:
    """Schema and metadata for a raw table.

    Attributes:
        name: Table name, also used as the Parquet file name.
        key: Join key that other tables use to look up its rows.
        columns: Column names mapped to their logical types, in default column order.
        local_time: Timestamp column that is converted to each row's local time zone.
        zone: Column containing the time zone for `local_time`.
        renames: Column renames applied to the typed table to disambiguate names shared across tables.
        csv_stem: Base name of the CSV export, if different from the table name.
        key_is_identity: Whether the key is always present, so even the string `null` is a valid ID.
    """

    name: str
    key: str
    columns: Mapping[str, ColumnKind]
    local_time: str | None = None
    zone: str | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    csv_stem: str | None = None
    key_is_identity: bool = False

    @property
    def csv_name(self) -> str:
        return f"{self.csv_stem or self.name}.csv"

    @property
    def raw_schema(self) -> str:
        """The raw Parquet schema as DDL: BIGINT for serial columns and STRING for all others."""
        serial_cols = self.columns_of(ColumnKind.SERIAL)
        return ", ".join(
            f"{name} {'bigint' if name in serial_cols else 'string'}"
            for name in self.columns
        )

    def columns_of(self, *kinds: ColumnKind) -> list[str]:
        return [name for name, kind in self.columns.items() if kind in kinds]


REFERRALS = Table(
    name="user_referrals",
    key="referral_id",
    key_is_identity=True,
    columns={
        "referral_id": ColumnKind.TEXT,
        "referral_at": ColumnKind.TIME,
        "referee_id": ColumnKind.TEXT,
        "referee_name": ColumnKind.TEXT,
        "referee_phone": ColumnKind.TEXT,
        "referral_reward_id": ColumnKind.INTEGER,
        "referral_source": ColumnKind.TEXT,
        "referrer_id": ColumnKind.TEXT,
        "transaction_id": ColumnKind.TEXT,
        "updated_at": ColumnKind.TIME,
        "user_referral_status_id": ColumnKind.INTEGER,
    },
)

REWARD_LOGS = Table(
    name="user_referral_logs",
    key="user_referral_id",
    columns={
        "id": ColumnKind.SERIAL,
        "user_referral_id": ColumnKind.TEXT,
        "source_transaction_id": ColumnKind.TEXT,
        "created_at": ColumnKind.TIME,
        "is_reward_granted": ColumnKind.FLAG,
    },
    renames={"id": "referral_log_id", "created_at": "reward_granted_at"},
)

MEMBER_LOGS = Table(
    name="user_logs",
    key="user_id",
    columns={
        "id": ColumnKind.SERIAL,
        "user_id": ColumnKind.TEXT,
        "name": ColumnKind.TEXT,
        "phone_number": ColumnKind.TEXT,
        "homeclub": ColumnKind.TEXT,
        "timezone_homeclub": ColumnKind.TEXT,
        "membership_expired_date": ColumnKind.TIME,
        "is_deleted": ColumnKind.FLAG,
    },
    local_time="membership_expired_date",
    zone="timezone_homeclub",
    renames={"id": "user_log_id"},
)

LEAD_LOGS = Table(
    name="lead_logs",
    key="lead_id",
    csv_stem="lead_log",
    columns={
        "id": ColumnKind.SERIAL,
        "lead_id": ColumnKind.TEXT,
        "source_category": ColumnKind.TEXT,
        "created_at": ColumnKind.TIME,
        "preferred_location": ColumnKind.TEXT,
        "timezone_location": ColumnKind.TEXT,
        "current_status": ColumnKind.TEXT,
    },
    local_time="created_at",
    zone="timezone_location",
    renames={
        "id": "lead_log_id",
        "source_category": "lead_source_category",
        "created_at": "lead_created_at",
        "current_status": "lead_status",
    },
)

PAYMENTS = Table(
    name="paid_transactions",
    key="transaction_id",
    columns={
        "transaction_id": ColumnKind.TEXT,
        "transaction_status": ColumnKind.TEXT,
        "transaction_at": ColumnKind.TIME,
        "transaction_location": ColumnKind.TEXT,
        "timezone_transaction": ColumnKind.TEXT,
        "transaction_type": ColumnKind.TEXT,
    },
    local_time="transaction_at",
    zone="timezone_transaction",
)

STATUSES = Table(
    name="user_referral_statuses",
    key="id",
    columns={
        "id": ColumnKind.INTEGER,
        "description": ColumnKind.TEXT,
        "created_at": ColumnKind.TIME,
    },
    renames={"id": "status_id", "created_at": "status_created_at"},
)

REWARDS = Table(
    name="referral_rewards",
    key="id",
    columns={
        "id": ColumnKind.INTEGER,
        "reward_value": ColumnKind.INTEGER,
        "created_at": ColumnKind.TIME,
        "reward_type": ColumnKind.INTEGER,
    },
    renames={"id": "reward_id", "created_at": "reward_created_at"},
)

# The seven tables that make up an export.
EXPORT_TABLES = (
    REFERRALS,
    REWARD_LOGS,
    MEMBER_LOGS,
    LEAD_LOGS,
    PAYMENTS,
    STATUSES,
    REWARDS,
)

# Incremental feeds: full records for new and updated referrals, and whole CSV files from club tills.
REFERRAL_UPDATES = Table(
    name="referral_updates",
    key="referral_id",
    columns={"update_id": ColumnKind.SERIAL, **REFERRALS.columns},
)
PAYMENT_FILES = Table(
    name="payment_files",
    key="file_name",
    key_is_identity=True,
    columns={"file_name": ColumnKind.TEXT, "csv_text": ColumnKind.TEXT},
)
