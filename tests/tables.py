"""Factories for test input rows. All names, phone numbers and IDs are synthetic.

Combining one default row from each factory produces a referral that qualifies for its reward.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vouchlens.sources.schema import (
    EXPORT_TABLES,
    PAYMENT_FILES,
    REFERRAL_UPDATES,
    ColumnKind,
    Table,
)

STATUS_ROWS = [
    {"id": str(status_id), "description": label, "created_at": "2024-01-01T00:00:00Z"}
    for status_id, label in enumerate(
        ["Menunggu", "Berhasil", "Tidak Berhasil", "Dibatalkan", "BERHASIL"], start=1
    )
]
REWARD_ROWS = [
    {
        "id": str(reward_id),
        "reward_value": value,
        "created_at": "2024-01-01T00:00:00Z",
        "reward_type": "1",
    }
    for reward_id, value in enumerate(
        ["10", "10 days", "0", "-7", "3.5", "null"], start=1
    )
]

# Default referral timestamp.
START = datetime(2024, 5, 10, 3)


def timestamp_after(**offset: float) -> str:
    return str(START + timedelta(**offset))


def referral(key: str = "a", **changes: object) -> dict:
    return {
        "referral_id": key,
        "referral_at": "2024-05-10T03:00:00Z",
        "referee_id": f"guest-{key}",
        "referee_name": "ada LOVELY",
        "referee_phone": f"phone-{key}",
        "referral_reward_id": "1",
        "referral_source": "User Sign Up",
        "referrer_id": f"member-{key}",
        "transaction_id": f"payment-{key}",
        "updated_at": "2024-05-11T03:00:00Z",
        "user_referral_status_id": "2",
        **changes,
    }


def reward_log(row_id: int, key: str = "a", **changes: object) -> dict:
    return {
        "id": row_id,
        "user_referral_id": key,
        "source_transaction_id": f"payment-{key}",
        "created_at": "2024-05-12T03:00:00Z",
        "is_reward_granted": "TRUE",
        **changes,
    }


def member(row_id: int, key: str = "a", **changes: object) -> dict:
    return {
        "id": row_id,
        "user_id": f"member-{key}",
        "name": f"member {key}",
        "phone_number": f"member-phone-{key}",
        "homeclub": "NORTH PARK",
        "timezone_homeclub": "Asia/Jakarta",
        "membership_expired_date": "2025-01-01",
        "is_deleted": "false",
        **changes,
    }


def lead(row_id: int, key: str = "a", **changes: object) -> dict:
    return {
        "id": row_id,
        "lead_id": f"guest-{key}",
        "source_category": "offline",
        "created_at": "2024-05-01T03:00:00Z",
        "preferred_location": "NORTH PARK",
        "timezone_location": "Asia/Jakarta",
        "current_status": "Enquiry",
        **changes,
    }


def payment(key: str = "a", **changes: object) -> dict:
    return {
        "transaction_id": f"payment-{key}",
        "transaction_status": "PAID",
        "transaction_at": "2024-05-10T05:00:00Z",
        "transaction_location": "NORTH PARK",
        "timezone_transaction": "Asia/Jakarta",
        "transaction_type": "NEW",
        **changes,
    }


def arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    fields = [
        (name, pa.int64() if kind is ColumnKind.SERIAL else pa.string())
        for name, kind in table.columns.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def frame(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the table's raw schema."""
    return spark.createDataFrame(arrow_table(table, rows))


def write_tables(data_dir: Path, rows_by_table: Mapping[Table, Iterable[dict]]) -> str:
    """Write all raw tables to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in (*EXPORT_TABLES, REFERRAL_UPDATES, PAYMENT_FILES):
        pq.write_table(
            arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)
