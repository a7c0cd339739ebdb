"""Catalogue of the warehouse jobs by name, for the command line and tests.

Each job is a function ``(spark, source) -> DataFrame`` where ``source``
is a folder of landed source files (``<table>.parquet``), a
:class:`varejo.sources.JdbcSource`, or a dict of DataFrames.
"""

from __future__ import annotations

from varejo import streaming
from varejo.plans import (
    adjustments,
    baskets,
    customers,
    dimensions,
    facts,
    forecast,
    history,
    late_items,
    quality,
    refresh,
    registrations,
    repeat_purchases,
    reports,
    sequences,
    stored_reports,
    transforms,
    warehouse,
)

JOBS = {
        "scan_categories": transforms.scan_categories,
        "scan_customers": transforms.scan_customers,
        "scan_products": transforms.scan_products,
        "scan_sales": transforms.scan_sales,
        "scan_sales_items": transforms.scan_sales_items,
        "scan_sellers": transforms.scan_sellers,
        "scan_suppliers": transforms.scan_suppliers,
        "surrogate_key": transforms.surrogate_key,
        "date_parts": transforms.date_parts,
        "date_key": transforms.date_key,
        "uppercase_text": transforms.uppercase_text,
        "state_region": transforms.state_region,
        "item_subtotal": transforms.item_subtotal,
        "dim_dates": dimensions.dim_dates,
        "dim_state_customer": dimensions.dim_state_customer,
        "dim_state_seller": dimensions.dim_state_seller,
        "dim_state_supplier": dimensions.dim_state_supplier,
        "dim_sellers": dimensions.dim_sellers,
        "dim_suppliers": dimensions.dim_suppliers,
        "dim_customers": dimensions.dim_customers,
        "dim_categories": dimensions.dim_categories,
        "dim_products": dimensions.dim_products,
        "dim_sales": dimensions.dim_sales,
        "dim_sales_items": dimensions.dim_sales_items,
        "dim_state": dimensions.dim_state,
        "dim_calendar": dimensions.dim_calendar,
        "fact_sales": facts.fact_sales,
        "fact_sales_with_orphans": facts.fact_sales_with_orphans,
        "fact_sales_positional": facts.fact_sales_positional,
        "fact_preview": facts.fact_preview,
        "revenue_total": reports.revenue_total,
        "revenue_by_category": reports.revenue_by_category,
        "revenue_by_product": reports.revenue_by_product,
        "revenue_by_customer_region": reports.revenue_by_customer_region,
        "category_share": reports.category_share,
        "revenue_growth": reports.revenue_growth,
        "revenue_running_total": reports.revenue_running_total,
        "period_summary": reports.period_summary,
        "period_rollup": reports.period_rollup_sales,
        "top_products": reports.top_products,
        "product_abc": reports.product_abc,
        "seller_commissions": reports.seller_commissions,
        "top_seller_commissions": reports.top_seller_commissions,
        "customers_by_state": reports.customers_by_state,
        "sellers_by_state": reports.sellers_by_state,
        "suppliers_by_state": reports.suppliers_by_state,
        "active_customers_by_state": reports.active_customers_by_state,
        "active_suppliers_by_state": reports.active_suppliers_by_state,
        "approx_active_customers_by_state": reports.approx_active_customers_by_state,
        "approx_subtotal_quantiles": reports.approx_subtotal_quantiles,
        "approx_distinct_products_by_category": reports.approx_distinct_products_by_category,
        "seller_ranking_by_region": reports.seller_ranking_by_region,
        "category_mix_by_region": reports.category_mix_by_region,
        "customer_cohorts": customers.customer_cohorts,
        "basket_rules": baskets.basket_rules,
        "orphan_items": quality.orphan_items,
        "dedupe_sales_orders": quality.dedupe_sales_orders,
        "duplicate_source_ids": quality.duplicate_source_ids,
        "sale_total_reconciliation": quality.sale_total_reconciliation,
        "unsold_products": quality.unsold_products,
        "idle_suppliers": quality.idle_suppliers,
        "source_validation": quality.source_validation,
        "table_profile": quality.table_profile,
        "customer_rfm": customers.customer_rfm,
        "customer_segments": customers.customer_segments,
        "market_basket_pairs": baskets.market_basket_pairs,
        "frequent_product_sets": baskets.frequent_product_sets,
        "dim_customers_history": history.dim_customers_history,
        "dim_products_history": history.dim_products_history,
        "fact_sales_as_of": history.fact_sales_as_of,
        "price_change_effect": history.price_change_effect,
        "late_item_merge": late_items.late_item_merge,
        "commission_adjustments": adjustments.commission_adjustments,
        "warehouse_reports": stored_reports.warehouse_reports,
        "warehouse_refresh": refresh.warehouse_refresh,
        "repeat_purchase_scores": repeat_purchases.repeat_purchase_scores,
        "registered_twice": registrations.registered_twice,
        "purchase_sequences": sequences.purchase_sequences,
        "revenue_forecast": forecast.revenue_forecast,
        "source_snapshot": warehouse.source_snapshot,
        "warehouse_build": warehouse.warehouse_build,
        "warehouse_write": warehouse.warehouse_write,
        "incremental_fact_load": warehouse.incremental_fact_load,
        "stream_fact_join": streaming.stream_fact_append,
        "stream_fact_append": streaming.stream_fact_append,
        "stream_revenue_by_month": streaming.stream_revenue_by_month,
        "stream_active_customers": streaming.stream_active_customers,
}
