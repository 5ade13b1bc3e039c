"""Store referrals and upsert batches of new and changed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.parsing import read_time
from vouchlens.functions.text import is_missing
from vouchlens.operators.conform import nullify_empty_strings
from vouchlens.operators.frames import alias_columns
from vouchlens.operators.lookup import lookup
from vouchlens.operators.ranking import latest_per_key
from vouchlens.sources.catalog import read_raw_table
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import REFERRAL_UPDATES, REFERRALS
from vouchlens.sources.scratch import scratch_folder
from vouchlens.sources.stored_table import StoredTable


class ReferralStore:
    """The latest raw version of each referral, with the `update_id` and `action` that produced it.

    Versions are ranked by `updated_at`, with unparseable timestamps last. Ties prefer the higher `update_id`,
    with the exported row lowest. Batches can therefore be replayed, split or reordered safely.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        table_schema = f"{REFERRALS.raw_schema}, update_id bigint, action string"
        quarantine_schema = f"{REFERRAL_UPDATES.raw_schema}, reason string"
        self.table = StoredTable(
            spark, join(folder, "referrals"), table_schema, ["referral_id"]
        )
        self.quarantine = StoredTable(
            spark, join(folder, "quarantined_updates"), quarantine_schema, ["update_id"]
        )

    def initialize(self, referrals: DataFrame) -> None:
        """Load the exported referrals, unless the table already exists."""
        if not self.table.exists():
            audit_columns = {
                "update_id": F.lit(None).cast("bigint"),
                "action": F.lit("kept"),
            }
            self.table.overwrite(
                nullify_empty_strings(referrals, REFERRALS).withColumns(audit_columns)
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert records that are new or supersede the stored version, and quarantine those without a referral id."""
        is_missing_id = is_missing("referral_id")
        rejected = updates.filter(is_missing_id).distinct()
        self.quarantine.replace(
            rejected.withColumn("reason", F.lit("missing_referral_id"))
        )

        precedence = F.struct(read_time("updated_at").alias("time"), "update_id")
        accepted = nullify_empty_strings(
            updates.filter(~is_missing_id), REFERRAL_UPDATES
        )
        latest_updates = latest_per_key(accepted, ["referral_id"], [precedence])
        existing = self.table.read_matching(updates, "referral_id").select(
            "referral_id",
            *alias_columns(
                rival=precedence, was_exported=F.col("action") != "inserted"
            ),
        )
        upserts = lookup(latest_updates, existing, "referral_id").filter(
            F.isnull("rival") | (precedence > F.col("rival"))
        )
        action = F.when(F.col("was_exported"), "updated").otherwise("inserted")
        self.table.replace(upserts.withColumn("action", action))


def referral_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the referral updates into the exported referrals and return the resulting table."""
    store = ReferralStore(spark, scratch_folder(spark, "referral-store"))
    store.initialize(read_raw_table(spark, data_dir, REFERRALS))
    store.merge(read_raw_table(spark, data_dir, REFERRAL_UPDATES))
    return store.table.read()
