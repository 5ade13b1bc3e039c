"""Individual steps of the report and profiling jobs, for tracing an unexpected value back to its source.

Each view runs the same code as the job on full tables and returns only the columns its step reads or adds.
"""

from vouchlens.plans.steps.figures import (
    profile_data_type,
    profile_distinct_count,
    profile_min_max,
    profile_null_count,
    profile_row_count,
    profile_table,
    profile_union,
)
from vouchlens.plans.steps.files import (
    csv_scan,
    csv_scan_inferred,
    profile_csv_sink,
    report_csv_sink,
)
from vouchlens.plans.steps.joins import (
    case_when,
    derive_columns,
    filter_equals,
    join_latest_log,
    join_lead_guarded,
    join_referrer,
    join_reward,
    join_status,
    join_transaction,
    localize_joined_zone,
    report_projection,
)
from vouchlens.plans.steps.rules import (
    boolean_logic,
    compare_predicates,
    in_list,
    membership_active,
    null_predicates,
    num_reward_days,
    paid_without_reward,
    reward_without_success,
    reward_without_transaction,
    rule_verdict,
    same_month,
    success_without_reward,
    transaction_before_referral,
    valid_rewarded,
    valid_unrewarded,
)
from vouchlens.plans.steps.values import (
    cast_boolean,
    cast_int,
    coerce_numeric,
    default_to_string,
    localize_own_zone,
    parse_timestamp,
    project_rename,
    title_case,
)

__all__ = [
    "boolean_logic",
    "case_when",
    "cast_boolean",
    "cast_int",
    "coerce_numeric",
    "compare_predicates",
    "csv_scan",
    "csv_scan_inferred",
    "default_to_string",
    "derive_columns",
    "filter_equals",
    "in_list",
    "join_latest_log",
    "join_lead_guarded",
    "join_referrer",
    "join_reward",
    "join_status",
    "join_transaction",
    "localize_joined_zone",
    "localize_own_zone",
    "membership_active",
    "null_predicates",
    "num_reward_days",
    "paid_without_reward",
    "parse_timestamp",
    "profile_csv_sink",
    "profile_data_type",
    "profile_distinct_count",
    "profile_min_max",
    "profile_null_count",
    "profile_row_count",
    "profile_table",
    "profile_union",
    "project_rename",
    "report_csv_sink",
    "report_projection",
    "reward_without_success",
    "reward_without_transaction",
    "rule_verdict",
    "same_month",
    "success_without_reward",
    "title_case",
    "transaction_before_referral",
    "valid_rewarded",
    "valid_unrewarded",
]
