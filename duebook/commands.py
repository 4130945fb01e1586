"""Registry of the jobs and reports exposed as CLI commands."""

from __future__ import annotations

from duebook.models import (
    anomalies,
    cash,
    payments,
    recommendations,
    segments,
    term_mix,
)
from duebook.operators import calendar, corrections, integrity, orders
from duebook.operators.terms import qualifying_orders
from duebook.periods import Period
from duebook.plans import (
    audits,
    books,
    holidays,
    ledger,
    load,
    publishing,
    rebuild,
    recurring,
    revisions,
)
from duebook.reports import (
    aging,
    customers,
    dunning,
    estimates,
    lateness,
    policy,
    products,
    receivables,
    terms,
)
from duebook.streaming.corrections import (
    stream_overdue_payments,
    stream_payment_corrections,
)
from duebook.streaming.orders import stream_ledger_upkeep, stream_order_terms
from duebook.streaming.totals import stream_daily_order_value, stream_product_totals

# Jobs handle their own writes.
JOBS = (
    rebuild.rebuild_and_report,
    load.load_sales_schema,
    load.upsert_customers,
    ledger.publish_ledger,
    ledger.bootstrap_ledger,
    ledger.backfill_ledger,
    ledger.close_quarter,
    ledger.refresh_stored_terms,
    ledger.refresh_stored_due_dates,
    revisions.store_corrections,
    revisions.correct_and_backfill,
    revisions.merge_order_entries,
    revisions.complete_ledger,
    holidays.apply_holiday_changes,
    recurring.incremental_ledger_run,
    books.close_months,
    books.late_interest_run,
    books.publish_sales_facts,
    audits.audit_constraints,
    audits.quarantine_broken_keys,
    publishing.scan_table,
    publishing.list_unused,
    stream_ledger_upkeep,
    stream_order_terms,
    stream_payment_corrections,
    stream_overdue_payments,
    stream_daily_order_value,
    stream_product_totals,
)

# Report results are stored as ``reports/<name>``.
REPORTS = (
    orders.orders_in_period,
    orders.matured_orders,
    orders.customer_orders,
    orders.orders_per_customer,
    calendar.business_calendar,
    qualifying_orders,
    corrections.correction_impact,
    corrections.paid_date_history,
    integrity.check_primary_keys,
    integrity.check_foreign_keys,
    integrity.check_unique_holidays,
    integrity.check_columns,
    terms.extended_term_customers,
    terms.stored_extended_term_customers,
    terms.customers_on_term,
    terms.next_quarter_entitlement,
    terms.customer_term_history,
    terms.term_transitions,
    terms.ledger_drift,
    policy.unpaid_extension_audit,
    policy.paid_only_rule_effect,
    policy.extended_term_effect,
    policy.holiday_impact,
    policy.point_in_time_terms,
    lateness.overdue_payments,
    lateness.business_days_late,
    lateness.customer_overdue_summary,
    lateness.late_payment_streaks,
    lateness.customer_lateness_trend,
    lateness.territory_rollup,
    customers.customer_statistics,
    customers.order_receivable_weights,
    customers.top_products_per_customer,
    customers.rolling_receivable_index,
    products.product_statistics,
    products.product_totals,
    products.top_customers_per_product,
    products.product_late_exposure,
    products.order_total_reconciliation,
    products.products_bought_together,
    products.product_groups,
    dunning.dunning_worklist,
    aging.receivables_aging,
    aging.aging_roll_rates,
    aging.expected_credit_loss,
    receivables.daily_open_receivables,
    receivables.days_sales_outstanding,
    receivables.collection_curve,
    receivables.customer_statements,
    receivables.receivables_concentration,
    receivables.peak_credit_exposure,
    estimates.approx_product_buyers,
    estimates.approx_late_payers,
    estimates.approx_overdue_quantiles,
    estimates.approx_frequent_products,
    estimates.audit_sample_orders,
    payments.late_payment_model,
    payments.days_to_pay_model,
    cash.cash_receipts_forecast,
    term_mix.term_mix_projection,
    segments.payer_segments,
    recommendations.product_recommendations,
    anomalies.payment_anomalies,
)

# For reports that need only part of the ledger, map the report period to the date range to read.
LEDGER_SPANS = {
    terms.extended_term_customers: Period.with_history,
    **dict.fromkeys(
        (
            orders.orders_in_period,
            orders.matured_orders,
            terms.stored_extended_term_customers,
            terms.customers_on_term,
            lateness.overdue_payments,
            lateness.customer_overdue_summary,
            customers.customer_statistics,
            customers.order_receivable_weights,
            customers.top_products_per_customer,
            products.product_statistics,
            products.product_totals,
            products.top_customers_per_product,
        ),
        Period.whole_quarters,
    ),
}
