"""Each query against its reference SQL, on the smallest scale and on the odd tables."""

import pytest

from quayside.plans import (
    bazaar, corrections, jobs, marts, payments, person_reports, persons, purchases, reports, restatements, source_changes, withdrawals,
)
from quayside.plans import expected as X
from quayside.plans import expected_changes as Y
from quayside.testing import frames_match
from tests.conftest import duck


def bazaar_orders(spark, tables_dir):
    """The added orders without the ids that the load gave to buyers and products."""
    return bazaar.add_bazaar_source(spark, tables_dir).drop("customer_id", "product_id")


def withdrawn_orders(spark, tables_dir):
    """The orders after the withdrawal, without the ids of the runs that wrote them."""
    return withdrawals.withdraw_deliveries(spark, tables_dir).drop("load_id")


CASES = {
    "read_order_feed": (reports.read_order_feed, X.READ_ORDER_FEED_SQL),
    "conform_orders": (reports.conform_orders, X.CONFORMED_ORDERS_SQL),
    "conform_customers": (reports.conform_customers, X.CONFORMED_CUSTOMERS_SQL),
    "conform_products": (reports.conform_products, X.CONFORMED_PRODUCTS_SQL),
    "split_order_rejects": (reports.split_order_rejects, X.SPLIT_ORDERS_SQL),
    "split_customer_rejects": (reports.split_customer_rejects, X.SPLIT_CUSTOMERS_SQL),
    "split_product_rejects": (reports.split_product_rejects, X.SPLIT_PRODUCTS_SQL),
    "latest_per_key_orders": (reports.latest_per_key_orders, X.LATEST_ORDERS_SQL),
    "extract_increment": (reports.extract_sample_increment, X.SAMPLE_INCREMENT_SQL),
    "partner_orders_as_of": (reports.partner_orders_as_of, X.ORDERS_AS_OF_SQL),
    "reject_reason_counts": (reports.reject_reason_counts, X.REJECT_REASONS_SQL),
    "reject_rate_by_file": (reports.reject_rate_by_file, X.REJECT_RATE_SQL),
    "redelivery_report": (reports.redelivery_report, X.REDELIVERIES_SQL),
    "version_conflicts": (reports.version_conflicts, X.VERSION_CONFLICTS_SQL),
    "change_time_ties": (reports.change_time_ties, X.CHANGE_TIME_TIES_SQL),
    "late_rows_report": (reports.late_rows_report, X.LATE_ROWS_SQL),
    "arrival_lag_by_month": (reports.arrival_lag_by_month, X.ARRIVAL_LAG_SQL),
    "profile_order_feed": (reports.profile_order_feed, X.PROFILE_SQL),
    "status_transitions": (reports.status_transitions, X.STATUS_TRANSITIONS_SQL),
    "completion_days_median": (reports.completion_days_median, X.COMPLETION_DAYS_SQL),
    "top_clients_by_spend": (reports.top_clients_by_spend, X.TOP_CLIENTS_SQL),
    "top_items_per_category": (reports.top_items_per_category, X.TOP_ITEMS_SQL),
    "orphan_order_refs": (reports.orphan_order_refs, X.ORPHAN_REFS_SQL),
    "key_collisions_across_sources": (reports.key_collisions_across_sources, X.KEY_COLLISIONS_SQL),
    "customer_history_scd2": (reports.customer_history_scd2, X.CUSTOMER_HISTORY_SQL),
    "customer_monthly_report": (reports.customer_monthly_report, X.CUSTOMER_MONTHLY_SQL),
    "category_monthly_sales": (reports.category_monthly_sales, X.CATEGORY_SALES_SQL),
    "current_watermarks": (reports.current_watermarks, X.WATERMARKS_SQL),
    "load_log_audit": (reports.load_log_audit, X.LOG_AUDIT_SQL),
    "add_source_orders": (jobs.add_source_orders, X.ADD_ORDERS_SQL),
    "add_source_customers": (jobs.add_source_customers, X.ADD_CUSTOMERS_SQL),
    "add_source_products": (jobs.add_source_products, X.ADD_PRODUCTS_SQL),
    "incremental_load_orders": (jobs.incremental_load_orders, X.INCREMENTAL_ORDERS_SQL),
    "incremental_load_customers": (jobs.incremental_load_customers, X.INCREMENTAL_CUSTOMERS_SQL),
    "incremental_load_products": (jobs.incremental_load_products, X.INCREMENTAL_PRODUCTS_SQL),
    "classify_changes": (jobs.classify_changes, X.CLASSIFY_RUN2_SQL),
    "upsert_orders": (jobs.upsert_orders, X.UPSERT_RUN2_SQL),
    "touched_partitions": (jobs.touched_partitions, X.TOUCHED_RUN2_SQL),
    "change_type_counts": (jobs.change_type_counts, X.CHANGE_COUNTS_SQL),
    "record_load": (jobs.record_load, X.RECORD_RUN2_SQL),
    "rerun_without_new_data": (jobs.rerun_without_new_data, X.RERUN_SQL),
    "replay_older_batch": (jobs.replay_older_batch, X.REPLAY_SQL),
    "resume_after_interrupted_load": (jobs.resume_after_interrupted_load, X.RESUME_SQL),
    "write_table_partitions": (jobs.write_table_partitions, X.ADD_ORDERS_SQL),
    "backfill_order_year": (jobs.backfill_order_year, X.BACKFILL_SQL),
    "far_future_guard": (jobs.far_future_guard, X.FAR_FUTURE_SQL),
    "source_contribution": (jobs.source_contribution, X.SOURCE_CONTRIBUTION_SQL),
    "source_vs_warehouse_reconcile": (jobs.source_vs_warehouse_reconcile, X.SOURCE_RECONCILE_SQL),
    "incremental_vs_full_diff": (jobs.incremental_vs_full_diff, X.INCREMENTAL_VS_FULL_SQL),
    "strict_watermark_loss": (jobs.strict_watermark_loss, X.STRICT_LOSS_SQL),
    "customer_monthly_report_incremental": (marts.customer_monthly_report_incremental, X.CUSTOMER_MONTHLY_SQL),
    "append_new_events": (marts.append_new_events, X.APPEND_EVENTS_SQL),
    "union_sources": (marts.union_sources_orders, X.UNION_SOURCES_SQL),
    "full_reload_orders": (jobs.full_reload_orders, X.FULL_RELOAD_SQL),
    "file_based_increments": (jobs.file_based_increments, X.FILE_BASED_SQL),
    "add_partner_source": (jobs.add_partner_source, X.ADD_PARTNER_SQL),
    "delete_propagation": (source_changes.delete_propagation, Y.DELETE_PROPAGATION_SQL),
    "quarantine_reprocessing": (corrections.quarantine_reprocessing, Y.QUARANTINE_REPROCESSING_SQL),
    "add_bazaar_source": (bazaar_orders, Y.BAZAAR_ORDERS_SQL),
    "append_payments": (payments.append_payments, Y.APPEND_PAYMENTS_SQL),
    "reconcile_order_payments": (payments.reconcile_order_payments, Y.RECONCILE_PAYMENTS_SQL),
    "cross_source_customer_match": (persons.cross_source_customer_match, Y.PERSONS_SQL),
    "orders_with_attributes_at_purchase": (purchases.orders_with_attributes_at_purchase, Y.PURCHASE_ATTRIBUTES_SQL),
    "withdraw_deliveries": (withdrawn_orders, Y.WITHDRAWN_DELIVERIES_SQL),
    "monthly_sales_restatements": (restatements.monthly_sales_restatements, Y.SALES_RESTATEMENTS_SQL),
    "customer_360": (person_reports.customer_360, Y.CUSTOMER_360_SQL),
    "cohort_retention": (person_reports.cohort_retention, Y.COHORT_RETENTION_SQL),
}

# Jobs that run whole loads take longest; they are checked on the smallest scale only.
LOADS = {name for name, (fn, _) in CASES.items() if fn.__module__.endswith("jobs")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    if scale == "odd" and name in LOADS and name not in {"add_source_orders", "incremental_load_orders"}:
        pytest.skip("load scenarios on the odd tables are covered by the two main loads")
    tables = data_root / scale
    fn, sql = CASES[name]
    got = fn(spark, str(tables)).toPandas()
    want = duck(tables).execute(sql).df()
    ok, why = frames_match(got, want)
    assert ok, why
