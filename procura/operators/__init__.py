"""Table operators: reusable DataFrame-to-DataFrame steps."""

from procura.operators.rows import (
    latest_per_key, top_per_group, attach_group_stats, null_safe_join, union_aligned,
    union_or_empty, conform_columns, fill_nulls, add_null_columns, clean_column_names,
    drop_placeholder_columns, cast_columns, booleans_to_strings, filter_codes,
    filter_id_range, exclude_prefixes, collect_sorted_set, collect_sorted_list,
    new_rows, sum_product, composition_totals, first_key_date, sorted_distinct, rank_in_group,
    filter_scope, lookup_text,
)
from procura.operators.groups import groups_by_shared_keys
from procura.operators.links import walk_links
from procura.operators.intervals import count_covering_intervals

__all__ = [
    "latest_per_key", "top_per_group", "attach_group_stats", "null_safe_join", "union_aligned",
    "union_or_empty", "conform_columns", "fill_nulls", "add_null_columns", "clean_column_names",
    "drop_placeholder_columns", "cast_columns", "booleans_to_strings", "filter_codes",
    "filter_id_range", "exclude_prefixes", "collect_sorted_set", "collect_sorted_list",
    "new_rows", "sum_product", "composition_totals", "first_key_date", "sorted_distinct",
    "rank_in_group", "filter_scope", "lookup_text",
    "groups_by_shared_keys", "walk_links", "count_covering_intervals",
]
