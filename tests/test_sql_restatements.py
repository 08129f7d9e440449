"""Every report with a fixed result equals its plain-SQL restatement in DuckDB."""

from __future__ import annotations

import pytest
from oracle import assert_same, duck

from kpiforge.operators import facts, history, landing, margin, marts, membership, quality, staging, warranty
from kpiforge.plans import jobs

SQL = {
    "staged_orders": staging.STAGED_ORDERS_SQL,
    "staged_subscription_events": staging.STAGED_SUBSCRIPTION_EVENTS_SQL,
    "staged_customers": staging.STAGED_CUSTOMERS_SQL,
    "staged_geo": staging.STAGED_GEO_SQL,
    "customer_history_replay": history.CUSTOMER_HISTORY_SQL,
    "customer_history_merge_batch": history.CUSTOMER_HISTORY_SQL,
    "customers_as_of": history.CUSTOMERS_AS_OF_SQL,
    "customer_changes_by_extract": history.CUSTOMER_CHANGES_BY_EXTRACT_SQL,
    "orders_fact_build": facts.ORDERS_FACT_SQL,
    "subscription_events_fact_build": facts.SUBSCRIPTION_EVENTS_FACT_SQL,
    "claims_fact_build": facts.CLAIMS_FACT_SQL,
    "orders_with_customer_version_as_of": facts.ORDERS_WITH_CUSTOMER_VERSION_AS_OF_SQL,
    "revenue_by_customer_geo_at_order": facts.REVENUE_BY_CUSTOMER_GEO_AT_ORDER_SQL,
    "revenue_by_acquisition_channel_at_order": facts.REVENUE_BY_ACQUISITION_CHANNEL_AT_ORDER_SQL,
    "revenue_summary_mart": marts.REVENUE_SUMMARY_MART_SQL,
    "subscription_metrics_mart": marts.SUBSCRIPTION_METRICS_MART_SQL,
    "warranty_rate_mart": marts.WARRANTY_RATE_MART_SQL,
    "headline_kpis": marts.HEADLINE_KPIS_SQL,
    "orders_unique_check": jobs.ORDERS_UNIQUE_CHECK_SQL,
    "orders_customer_relationship_check": jobs.ORDERS_CUSTOMER_RELATIONSHIP_CHECK_SQL,
    "orders_geo_not_null_check": jobs.ORDERS_GEO_NOT_NULL_CHECK_SQL,
    "orders_positive_values_check": jobs.ORDERS_POSITIVE_VALUES_CHECK_SQL,
    "claims_order_relationship_check": jobs.CLAIMS_ORDER_RELATIONSHIP_CHECK_SQL,
    "event_type_accepted_values_check": jobs.EVENT_TYPE_ACCEPTED_VALUES_CHECK_SQL,
    "revenue_reconciliation": jobs.REVENUE_RECONCILIATION_SQL,
    "mrr_tie_out": jobs.MRR_TIE_OUT_SQL,
    "subscriber_roll_forward_check": membership.SUBSCRIBER_ROLL_FORWARD_CHECK_SQL,
    "gross_margin_overall": margin.GROSS_MARGIN_OVERALL_SQL,
    "gross_margin_by_geography": margin.GROSS_MARGIN_BY_GEOGRAPHY_SQL,
    "gross_margin_by_channel": margin.GROSS_MARGIN_BY_CHANNEL_SQL,
    "gross_margin_by_product": margin.GROSS_MARGIN_BY_PRODUCT_SQL,
    "monthly_revenue_by_channel": margin.MONTHLY_REVENUE_BY_CHANNEL_SQL,
    "monthly_revenue_by_region": margin.MONTHLY_REVENUE_BY_REGION_SQL,
    "revenue_growth_calendar_true": margin.REVENUE_GROWTH_CALENDAR_TRUE_SQL,
    "revenue_growth_by_channel": margin.REVENUE_GROWTH_BY_CHANNEL_SQL,
    "quarterly_revenue_summary": margin.QUARTERLY_REVENUE_SUMMARY_SQL,
    "discount_depth_by_month": margin.DISCOUNT_DEPTH_BY_MONTH_SQL,
    "cogs_variance_vs_standard": margin.COGS_VARIANCE_VS_STANDARD_SQL,
    "cohort_warranty_rate": warranty.COHORT_WARRANTY_RATE_SQL,
    "warranty_rate_by_product": warranty.WARRANTY_RATE_BY_PRODUCT_SQL,
    "claims_cost_summary": warranty.CLAIMS_COST_SUMMARY_SQL,
    "net_revenue_after_refunds": warranty.NET_REVENUE_AFTER_REFUNDS_SQL,
    "warranty_claim_lag": warranty.WARRANTY_CLAIM_LAG_SQL,
    "churn_hazard_by_tenure": membership.CHURN_HAZARD_BY_TENURE_SQL,
    "churn_curve_fit": membership.CHURN_CURVE_FIT_SQL,
    "customers_from_orders": membership.CUSTOMERS_FROM_ORDERS_SQL,
    "attach_rate_by_cohort": membership.ATTACH_RATE_BY_COHORT_SQL,
    "membership_retention_cohorts": membership.MEMBERSHIP_RETENTION_COHORTS_SQL,
    "subscription_metrics_by_region": membership.SUBSCRIPTION_METRICS_BY_REGION_SQL,
    "arr_bridge": membership.ARR_BRIDGE_SQL,
    "defect_profile": quality.DEFECT_PROFILE_SQL,
    "defect_injection": quality.DEFECT_INJECTION_SQL,
    "population_summary": quality.POPULATION_SUMMARY_SQL,
    "late_parent_report": quality.LATE_PARENT_REPORT_SQL,
    "month_close_restatements": landing.MONTH_CLOSE_RESTATEMENTS_SQL,
    "build_agreement_check": landing.BUILD_AGREEMENT_CHECK_SQL,
    "incremental_orders_fact_refresh": landing.INCREMENTAL_ORDERS_FACT_REFRESH_SQL,
    "orders_stream_landing": jobs.ORDERS_STREAM_LANDING_SQL,
    "streaming_monthly_revenue": jobs.STREAMING_MONTHLY_REVENUE_SQL,
    "member_state_stream": jobs.MEMBER_STATE_STREAM_SQL,
    "raw_sources_load": jobs.RAW_SOURCES_LOAD_SQL,
    "csv_seed_export": jobs.CSV_SEED_EXPORT_SQL,
}

# Reports that read the customer history; the odd tables hold extracts with two
# different rows for one customer, which the history refuses by design.
READS_HISTORY = {
    "staged_customers",
    "customer_history_replay",
    "customer_history_merge_batch",
    "customers_as_of",
    "customer_changes_by_extract",
    "orders_fact_build",
    "subscription_events_fact_build",
    "orders_with_customer_version_as_of",
    "revenue_by_customer_geo_at_order",
    "revenue_by_acquisition_channel_at_order",
    "subscription_metrics_by_region",
    "incremental_orders_fact_refresh",
    "revenue_reconciliation",
}


@pytest.fixture(scope="module")
def small_db(small):
    return duck(small)


@pytest.fixture(scope="module")
def odd_db(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql_on_small_tables(spark, small, small_db, name):
    assert_same(getattr(jobs, name)(spark, small), small_db, SQL[name])


@pytest.mark.parametrize("name", sorted(set(SQL) - READS_HISTORY))
def test_matches_sql_on_odd_tables(spark, odd, odd_db, name):
    assert_same(getattr(jobs, name)(spark, odd), odd_db, SQL[name])


@pytest.mark.parametrize("name", ["customer_history_replay", "staged_customers", "orders_fact_build", "revenue_reconciliation"])
def test_conflicting_extract_rows_fail(spark, odd, name):
    with pytest.raises(Exception, match="conflicting"):
        getattr(jobs, name)(spark, odd).collect()
