"""Store payments deduplicated by transaction, so that the report's payment join can't fan out referrals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.logic import first_true_name
from vouchlens.functions.text import is_missing
from vouchlens.operators.conform import nullify_empty_strings
from vouchlens.operators.frames import union_all
from vouchlens.plans.outcomes import get_latest_payments
from vouchlens.sources.catalog import read_raw_table
from vouchlens.sources.filesystem import join
from vouchlens.sources.schema import PAYMENT_FILES, PAYMENTS
from vouchlens.sources.scratch import scratch_folder
from vouchlens.sources.stored_table import StoredTable
from vouchlens.sources.till_files import parse_payment_records


class PaymentStore:
    """The latest raw record for each transaction, with its `origin`: the exported `table` or a till `file`.

    Unparseable timestamps rank last. Ties prefer file records, then the greater string value, column by column, so
    loading files is idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{PAYMENTS.raw_schema}, origin string"
        self.table = StoredTable(
            spark, join(folder, "payments"), schema, ["transaction_id"]
        )
        self.quarantine = StoredTable(
            spark,
            join(folder, "quarantined_payments"),
            f"{schema}, file_name string, record_no int, line string, reason string",
            ["origin", "file_name"],
        )

    def initialize(self, payments: DataFrame) -> None:
        """Load the exported payments, unless the table already exists."""
        if not self.table.exists():
            reason = F.when(is_missing("transaction_id"), "missing_transaction_id")
            staged = nullify_empty_strings(payments, PAYMENTS).withColumns(
                {"origin": F.lit("table"), "reason": reason}
            )
            self.quarantine.replace(staged.filter("reason IS NOT NULL"))
            self._merge(staged)

    def merge(self, files: DataFrame) -> None:
        """Upsert valid records from till files, and replace each file's quarantined rows with its invalid records."""
        rejection_rules = {
            "incomplete_header": ~F.col("header_is_complete"),
            "short_line": F.col("surplus_fields") < 0,
            "long_line": F.col("surplus_fields") > 0,
            "missing_transaction_id": is_missing("transaction_id"),
        }
        staged = parse_payment_records(files).withColumns(
            {"origin": F.lit("file"), "reason": first_true_name(rejection_rules)}
        )
        file_keys = files.select("file_name", F.lit("file").alias("origin"))
        self.quarantine.replace_keys(file_keys, staged.filter("reason IS NOT NULL"))
        self._merge(staged)

    def _merge(self, staged: DataFrame) -> None:
        valid_payments = staged.filter("reason IS NULL").select(
            *PAYMENTS.columns, "origin"
        )
        if self.table.exists():
            valid_payments = union_all(
                [
                    valid_payments,
                    self.table.read_matching(valid_payments, "transaction_id"),
                ]
            )
        self.table.replace(
            get_latest_payments(valid_payments, F.col("origin") == "file")
        )


def payment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the till files into the exported payments and return the resulting table."""
    store = PaymentStore(spark, scratch_folder(spark, "payment-store"))
    store.initialize(read_raw_table(spark, data_dir, PAYMENTS))
    store.merge(read_raw_table(spark, data_dir, PAYMENT_FILES))
    return store.table.read()
