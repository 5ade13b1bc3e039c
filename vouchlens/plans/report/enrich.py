"""The enrichment stage: join each referral to its reward log, status, reward, payment, lead and referrer."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchlens.functions.bundles import (
    ColumnBundle,
    pack_timestamp_pair,
    unpack_timestamp_pair,
)
from vouchlens.functions.clock import to_local_ntz
from vouchlens.functions.text import quoted, title_case
from vouchlens.functions.tokens import pack_tokens, unpack_tokens
from vouchlens.operators.conform import convert_to_local_time
from vouchlens.operators.lookup import (
    lookup,
    salted_lookup,
    lookup_unique_and_salted,
    prefilter_by_keys,
)
from vouchlens.plans.report.history import get_current_rows
from vouchlens.plans.report.readings import DEFAULT_CONFIG, CorrectionConfig
from vouchlens.plans.vocabulary import LEAD_SOURCE, SOURCE_CATEGORIES
from vouchlens.sources.catalog import Catalog, read_raw_catalog
from vouchlens.sources.schema import (
    EXPORT_TABLES,
    LEAD_LOGS,
    MEMBER_LOGS,
    PAYMENTS,
    REFERRALS,
    REWARD_LOGS,
    REWARDS,
    STATUSES,
    ColumnKind,
    Table,
)

ENRICHED_COLUMNS = (
    "referral_id",
    "referral_details_id",
    "referral_source",
    "referral_source_category",
    "referral_at",
    "updated_at",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "timezone_homeclub",
    "membership_expired_date",
    "is_deleted",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "status_created_at",
    "reward_value",
    "reward_type",
    "reward_created_at",
    "transaction_id",
    "transaction_status",
    "transaction_at",
    "transaction_location",
    "transaction_type",
    "reward_granted_at",
    "is_reward_granted",
)

PAYMENT_LABELS = ("transaction_status", "transaction_location", "transaction_type")

# Timestamps with no time zone column of their own, which are converted to the referrer's time zone.
REFERRER_ZONE_TIME_COLUMNS = (
    "referral_at",
    "updated_at",
    "reward_granted_at",
    "status_created_at",
    "reward_created_at",
)

# Ids and phone numbers make up most of a referral's size, so they are packed to reduce shuffle size in the joins.
_TOKEN_COLUMNS = (
    "referral_id",
    "referrer_id",
    "referrer_phone_number",
    "referee_id",
    "referee_phone",
    "transaction_id",
    "user_referral_id",
    "user_id",
    "phone_number",
    "lead_id",
)

# Pass-through columns in the large joins. Low-cardinality columns come first so that they compress together.
_REFERRAL_TIME_COLUMNS = ("referral_at", "updated_at")
_REFERRAL_BUNDLE = ColumnBundle(
    "_own",
    dict(
        referral_source="string",
        user_referral_status_id="int",
        referral_reward_id="int",
        referee_name="string",
    ),
)
_PAYMENT_BUNDLE = ColumnBundle(
    "_paid",
    dict(
        transaction_status="string",
        transaction_type="string",
        transaction_location="string",
    ),
)
_FULL_BUNDLE = ColumnBundle(
    "_all",
    dict(is_reward_granted="boolean", lead_source_category="string"),
    including=(_PAYMENT_BUNDLE, _REFERRAL_BUNDLE),
)


def clean_payments(typed: DataFrame) -> DataFrame:
    """Title-case payment labels and convert to the club's local time, keeping the instant and validated time zone."""
    cleaned_df = convert_to_local_time(typed, PAYMENTS).withColumns(
        {name: title_case(name) for name in PAYMENT_LABELS}
    )
    return cleaned_df.withColumnsRenamed(
        {"instant": "transaction_instant", "zone": "transaction_zone"}
    )


def _prepare_leads(typed: DataFrame) -> DataFrame:
    return get_current_rows(typed, LEAD_LOGS).selectExpr(
        "lead_id", "lead_log_id", "lead_source_category", "zone AS lead_zone"
    )


def _prepare_reward_logs(typed: DataFrame) -> DataFrame:
    return get_current_rows(typed, REWARD_LOGS).selectExpr(
        "user_referral_id",
        "referral_log_id AS referral_details_id",
        "reward_granted_at",
        "is_reward_granted",
    )


def _prepare_referrers(typed: DataFrame) -> DataFrame:
    return get_current_rows(typed, MEMBER_LOGS).selectExpr(
        "user_id",
        "user_log_id",
        "name AS referrer_name",
        "phone_number AS referrer_phone_number",
        "homeclub AS referrer_homeclub",
        "timezone_homeclub",
        "zone AS referrer_zone",
        "membership_expired_date",
        "instant AS expiry_instant",
        "is_deleted",
    )


def _statuses(typed: DataFrame) -> DataFrame:
    return typed.select(
        "id",
        title_case("description").alias("referral_status"),
        F.col("created_at").alias("status_created_at"),
    )


def _prepare_rewards(typed: DataFrame) -> DataFrame:
    return typed.withColumnRenamed("created_at", "reward_created_at")


@dataclass(frozen=True)
class LookupSpec:
    """Specification of a join from referrals to a lookup table.

    Attributes:
        name: The lookup's role relative to the referral, such as `referrer`.
        table: The lookup table, which is joined on its key.
        via: The foreign key column in the referrals table.
        prepare: Reduces the typed table to its join key and the columns to add.
        source: If set, only referrals with exactly this source are matched.
        often_missing: Whether the foreign key is missing for a large share of referrals, which can skew the join.
    """

    name: str
    table: Table
    via: str
    prepare: Callable[[DataFrame], DataFrame]
    source: str | None = None
    often_missing: bool = False

    def applies(self) -> Column:
        return (
            F.col("referral_source").eqNullSafe(self.source)
            if self.source
            else F.lit(True)
        )

    def keyed(self, referrals: DataFrame) -> DataFrame:
        """Add the join key as `_link`, which is null for referrals that this lookup does not apply to."""
        return referrals.select(
            F.when(self.applies(), F.col(self.via)).alias("_link"), "*"
        )

    def attach(self, referrals: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join the prepared lookup table, choosing the join strategy based on its key."""
        lookup_key = self.table.key
        if self.via == REFERRALS.key:
            # Keys are unique on both sides, so there is no skew, and a plain join reuses the deduplication shuffle.
            return referrals.join(
                lookup_df.withColumnRenamed(lookup_key, self.via), self.via, "left"
            )
        if self.table is PAYMENTS:
            return salted_lookup(
                referrals, lookup_df, {self.via: lookup_key}, spread_by=REFERRALS.key
            )
        spread_by = REFERRALS.key if self.often_missing else None
        if self.source is None:
            return lookup(referrals, lookup_df, {self.via: lookup_key}, spread_by)
        return lookup(
            self.keyed(referrals), lookup_df, {"_link": lookup_key}, spread_by
        ).drop("_link")


_LEAD_LOOKUP = LookupSpec(
    "lead",
    LEAD_LOGS,
    "referee_id",
    _prepare_leads,
    source=LEAD_SOURCE,
    often_missing=True,
)
_PAYMENT_LOOKUP = LookupSpec(
    "transaction", PAYMENTS, "transaction_id", clean_payments, often_missing=True
)

# Lookups that add the least data come first, because each later shuffle includes the columns joined so far.
LOOKUP_SPECS = (
    _LEAD_LOOKUP,
    LookupSpec("log", REWARD_LOGS, "referral_id", _prepare_reward_logs),
    _PAYMENT_LOOKUP,
    LookupSpec(
        "referrer", MEMBER_LOGS, "referrer_id", _prepare_referrers, often_missing=True
    ),
    LookupSpec("status", STATUSES, "user_referral_status_id", _statuses),
    LookupSpec("reward", REWARDS, "referral_reward_id", _prepare_rewards),
)


def prepare_lookups(
    catalog: Catalog, reading: CorrectionConfig = DEFAULT_CONFIG
) -> dict[Table, DataFrame]:
    """Conform each lookup table present in the catalog, pack its token columns and prepare it for joining."""
    return {
        spec.table: spec.prepare(
            pack_tokens(
                reading.conform(catalog[spec.table], spec.table), _TOKEN_COLUMNS
            )
        )
        for spec in LOOKUP_SPECS
        if spec.table in catalog
    }


def prefilter_raw_tables(
    referrals: DataFrame, tables: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Return the raw tables, with the large ones prefiltered to the keys that the raw referrals reference.

    A few unreferenced keys may remain. The large tables are scanned but not shuffled, and all rows for a key are
    kept or dropped together.
    """
    filtered_tables = {
        spec.table: prefilter_by_keys(
            tables[spec.table],
            referrals.filter(spec.applies()),
            {spec.table.key: spec.via},
        )
        for spec in LOOKUP_SPECS
        if spec.table in tables
        and spec.table.columns[spec.table.key] is ColumnKind.TEXT
    }
    return {**tables, **filtered_tables}


def prefilter_lookups(
    referrals: DataFrame, lookups: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Prefilter prepared lookups in the same way as `prefilter_raw_tables`."""
    return prefilter_raw_tables(pack_tokens(referrals, _TOKEN_COLUMNS), lookups)


def attach_lookups(
    referrals: DataFrame, lookups: Mapping[Table, DataFrame]
) -> DataFrame:
    """Join the given lookups to typed referrals. Duplicate payments produce duplicate referral rows."""
    return unpack_tokens(
        attach_lookups_to_packed(pack_referrals(referrals), lookups), _TOKEN_COLUMNS
    )


def pack_referrals(referrals: DataFrame) -> DataFrame:
    """Pack the referrals' ids and phone numbers into the compact encoding used by prepared lookups."""
    return pack_tokens(referrals, _TOKEN_COLUMNS)


def attach_lookups_to_packed(
    referrals: DataFrame, lookups: Mapping[Table, DataFrame]
) -> DataFrame:
    """Join lookups like `attach_lookups`, but take the output of `pack_referrals` and leave the result packed."""
    specs = [spec for spec in LOOKUP_SPECS if spec.table in lookups]
    lookup_columns = [
        name
        for spec in specs
        for name in lookups[spec.table].columns
        if name != spec.table.key
    ]
    output_columns = [*referrals.columns, *lookup_columns]
    if {LEAD_LOGS, PAYMENTS, REWARD_LOGS} <= lookups.keys():
        keyed_df = _LEAD_LOOKUP.keyed(_reorder_for_compression(referrals))
        referrals = _join_payments_and_leads(
            keyed_df, lookups[PAYMENTS], lookups[LEAD_LOGS]
        )
        specs = [spec for spec in specs if spec not in (_LEAD_LOOKUP, _PAYMENT_LOOKUP)]
    for spec in specs:
        referrals = spec.attach(
            _reorder_for_compression(referrals), lookups[spec.table]
        )
    return referrals.selectExpr(*map(quoted, output_columns))


def attach_in_bundles(
    referrals: DataFrame, lookups: Mapping[Table, DataFrame]
) -> DataFrame:
    """Join all six lookups like `attach_lookups`, with the pass-through columns bundled.

    This shuffles less data, provided that all label and name columns are needed downstream.
    """

    def join_tables(df: DataFrame, *tables: Table) -> DataFrame:
        return attach_lookups_to_packed(df, {table: lookups[table] for table in tables})

    keyed_df = _reorder_for_compression(
        pack_timestamp_pair(
            _REFERRAL_BUNDLE.tie(_LEAD_LOOKUP.keyed(pack_referrals(referrals))),
            *_REFERRAL_TIME_COLUMNS,
        )
    )
    with_payments_and_leads = _join_payments_and_leads(
        keyed_df,
        _reorder_for_compression(_PAYMENT_BUNDLE.tie(lookups[PAYMENTS])),
        lookups[LEAD_LOGS],
    )
    with_referrers = join_tables(
        _FULL_BUNDLE.tie(join_tables(with_payments_and_leads, REWARD_LOGS)), MEMBER_LOGS
    )
    unbundled_df = unpack_timestamp_pair(
        _FULL_BUNDLE.untie(with_referrers), *_REFERRAL_TIME_COLUMNS
    )
    return unpack_tokens(join_tables(unbundled_df, STATUSES, REWARDS), _TOKEN_COLUMNS)


def _join_payments_and_leads(
    keyed_df: DataFrame, payments: DataFrame, leads: DataFrame
) -> DataFrame:
    """Join payments and leads, leaving the result partitioned by referral id for the reward log join that follows."""
    payment_key = {_PAYMENT_LOOKUP.via: PAYMENTS.key}
    lead_key = {"_link": LEAD_LOGS.key}
    return lookup_unique_and_salted(
        keyed_df, payments, payment_key, leads, lead_key, gather_by=REFERRALS.key
    ).drop("_link")


def _reorder_for_compression(df: DataFrame) -> DataFrame:
    """Reorder columns so that repetitive values are adjacent, which improves shuffle compression."""
    dtypes = dict(df.dtypes)

    def sort_key(column_name: str) -> tuple[bool, ...]:
        is_long = dtypes[column_name].startswith(("timestamp", "bigint"))
        return (
            not column_name.endswith("_rest"),
            is_long,
            column_name.endswith("_name"),
            column_name not in _TOKEN_COLUMNS,
        )

    return df.selectExpr(*map(quoted, sorted(df.columns, key=sort_key)))


def with_source_category(referrals: DataFrame) -> DataFrame:
    """Add the source category to referrals already joined to leads. The source is matched before title-casing."""
    source = F.col("referral_source")
    category = F.when(source == LEAD_SOURCE, F.col("lead_source_category"))
    for source_name, fixed_category in SOURCE_CATEGORIES.items():
        category = category.when(source == source_name, fixed_category)
    return referrals.withColumns(
        {
            "referral_source": title_case(source),
            "referral_source_category": title_case(category),
        }
    )


def enrich(
    raw_referrals: DataFrame,
    lookups: Mapping[Table, DataFrame],
    reading: CorrectionConfig = DEFAULT_CONFIG,
    join_lookups: Callable[
        [DataFrame, Mapping[Table, DataFrame]], DataFrame
    ] = attach_lookups,
) -> DataFrame:
    """Enrich raw referrals with `ENRICHED_COLUMNS`, plus the instants and time zones behind the local timestamps.

    Omitting a lookup omits the columns that depend on it. Without the referrer lookup, timestamps are not converted
    to the report time zone.
    """
    joined_df = join_lookups(reading.conform(raw_referrals, REFERRALS), lookups)
    joined_df = joined_df.withColumn("referee_name", title_case("referee_name"))
    if LEAD_LOGS in lookups:
        joined_df = with_source_category(joined_df)
    return (
        convert_to_report_zone(joined_df, reading)
        if MEMBER_LOGS in lookups
        else joined_df
    )


def convert_to_report_zone(
    joined_df: DataFrame, reading: CorrectionConfig
) -> DataFrame:
    """Convert `REFERRER_ZONE_TIME_COLUMNS` to `report_zone`, keeping the original referral time as `referral_instant`."""
    fallbacks = (
        ["transaction_zone", "lead_zone", F.lit("UTC")]
        if reading.fallback_zones
        else []
    )
    with_report_zone = joined_df.withColumns(
        {
            "referral_instant": F.col("referral_at"),
            "report_zone": F.coalesce("referrer_zone", *fallbacks),
        }
    )
    report_zone = F.col("report_zone")
    local_times = {
        name: to_local_ntz(name, report_zone)
        for name in with_report_zone.columns
        if name in REFERRER_ZONE_TIME_COLUMNS
    }
    if reading.granted_only and "reward_granted_at" in local_times:
        local_times["reward_granted_at"] = F.when(
            F.col("is_reward_granted"), local_times["reward_granted_at"]
        )
    return with_report_zone.withColumns(local_times)


def enrich_catalog(
    catalog: Catalog, reading: CorrectionConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Enrich the catalog's referrals with whichever lookup tables the catalog contains."""
    return enrich(catalog[REFERRALS], prepare_lookups(catalog, reading), reading)


def load_enriched(
    spark: SparkSession,
    data_dir: str,
    reading: CorrectionConfig = DEFAULT_CONFIG,
    with_category: bool = False,
) -> DataFrame:
    """Load and enrich the referrals. Leads are read only if needed for the source category or fallback time zones."""
    needs_leads = with_category or reading.fallback_zones
    tables = [table for table in EXPORT_TABLES if needs_leads or table is not LEAD_LOGS]
    return enrich_catalog(read_raw_catalog(spark, data_dir, tables), reading)


def load_referrals_with_lookups(
    spark: SparkSession, data_dir: str, *tables: Table
) -> DataFrame:
    """Load referrals with the default config and join only the given lookup tables."""
    catalog = read_raw_catalog(spark, data_dir, [REFERRALS, *tables])
    return attach_lookups(
        DEFAULT_CONFIG.conform(catalog[REFERRALS], REFERRALS), prepare_lookups(catalog)
    )


def attached_log_ids(catalog: Catalog) -> DataFrame:
    """Return the ids of the reward log, lead row and member snapshot that the report joins to each referral."""
    return enrich_catalog(catalog).select(
        "referral_id", "referral_details_id", "lead_log_id", "user_log_id"
    )


def enrich_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalised row per referral and matching payment, with timestamps in local time."""
    return load_enriched(spark, data_dir, with_category=True).select(*ENRICHED_COLUMNS)


def source_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each referral as online or offline. Only lead-sourced referrals inherit the lead's category."""
    return with_source_category(
        load_referrals_with_lookups(spark, data_dir, LEAD_LOGS)
    ).select(
        "referral_id", "referral_source", "referral_source_category", "lead_log_id"
    )
