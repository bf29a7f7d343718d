"""Generic DataFrame operators. They take column names, so they work on any table."""

from borderstar.operators.conform import conform_codes, drop_null_rows, flag_listed, sql_over_view
from borderstar.operators.joins import broadcast_if_bounded, is_bounded, with_join_hint
from borderstar.operators.keys import read_numbered, with_dense_id, write_in_order
from borderstar.operators.versions import distinct_rows, latest_versions
from borderstar.operators.profile import row_count, value_counts, null_profile, profile_columns
from borderstar.operators.quality import non_empty_report, key_violations, orphan_values
from borderstar.operators.ranking import top_k_per_group, flag_extremes
from borderstar.operators.stats import pearson_r, least_squares

__all__ = [
    "conform_codes",
    "drop_null_rows",
    "flag_listed",
    "sql_over_view",
    "broadcast_if_bounded",
    "is_bounded",
    "with_join_hint",
    "read_numbered",
    "with_dense_id",
    "write_in_order",
    "distinct_rows",
    "latest_versions",
    "row_count",
    "value_counts",
    "null_profile",
    "profile_columns",
    "non_empty_report",
    "key_violations",
    "orphan_values",
    "top_k_per_group",
    "flag_extremes",
    "pearson_r",
    "least_squares",
]
