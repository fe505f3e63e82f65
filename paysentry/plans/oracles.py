"""SQL statements (DuckDB dialect) that state what some jobs return, kept beside the jobs as tests of them."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file in this package's sql folder.
JOB_SQL = {
    "bronze_quality_profile": "raw_payment_quality_profile.sql",
    "duplicate_keys": "repeated_transaction_ids.sql",
    "input_table_checks": "input_table_health.sql",
    "cdc_apply_changes": "compacted_profiles.sql",
    "cdc_change_history": "changes_per_version.sql",
    "table_diff": "profile_versions_diff.sql",
    "silver_products": "typed_products.sql",
    "silver_customers": "typed_customers.sql",
    "document_field_presence": "order_field_presence.sql",
    "batch_quality_stable": "batch_accept_rates.sql",
    "sales_by_category": "category_sales_ranking.sql",
    "cdc_change_feed": "profile_changes_30_to_60.sql",
    "cdc_key_history": "profile_history_of_customer_7.sql",
    "kv_shard_modulo": "profile_key_shards.sql",
    "order_document_triage": "order_line_triage.sql",
    "paid_order_revenue": "paid_revenue_per_category.sql",
    "order_latest_versions": "latest_order_versions.sql",
    "cdc_table_mutations": "profile_table_mutations.sql",
}


def sql_for(job: str) -> str:
    return (_SQL_DIR / JOB_SQL[job]).read_text()
