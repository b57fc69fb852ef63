"""Every job with reference SQL returns exactly what the SQL states, on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from clickpath.plans import (
    exports,
    ingest,
    ingest_sql,
    journeys,
    journeys_sql,
    metrics,
    metrics_sql,
    quality,
    quality_sql,
    shop,
    shop_sql,
    study,
    study_sql,
)

from tests.helpers import assert_same_rows

JOBS = {
    "clean_events": (metrics.clean_events, metrics_sql.CLEAN_EVENTS_SQL),
    "rejected_events": (metrics.rejected_events, quality_sql.REJECTED_EVENTS_SQL),
    "sessionize": (metrics.sessionize, metrics_sql.SESSIONIZE_SQL),
    "session_summary": (metrics.session_summary, metrics_sql.SESSION_SUMMARY_SQL),
    "first_purchase": (metrics.first_purchase, metrics_sql.FIRST_PURCHASE_SQL),
    "sessions_before_purchase": (metrics.sessions_before_purchase, metrics_sql.SESSIONS_BEFORE_PURCHASE_SQL),
    "durations_before_purchase": (metrics.durations_before_purchase, metrics_sql.DURATIONS_BEFORE_PURCHASE_SQL),
    "median_visits_before_order": (metrics.median_visits_before_order, metrics_sql.MEDIAN_VISITS_BEFORE_ORDER_SQL),
    "median_duration_before_order": (metrics.median_duration_before_order, metrics_sql.MEDIAN_DURATION_BEFORE_ORDER_SQL),
    "order_metrics": (metrics.order_metrics, metrics_sql.ORDER_METRICS_SQL),
    "strict_order_metrics": (metrics.strict_order_metrics, metrics_sql.STRICT_ORDER_METRICS_SQL),
    "time_in_shop_before_purchase": (metrics.time_in_shop_before_purchase, metrics_sql.TIME_IN_SHOP_BEFORE_PURCHASE_SQL),
    "customer_purchase_journey": (metrics.customer_purchase_journey, metrics_sql.CUSTOMER_PURCHASE_JOURNEY_SQL),
    "visits_before_order_distribution": (
        metrics.visits_before_order_distribution,
        metrics_sql.VISITS_BEFORE_ORDER_DISTRIBUTION_SQL,
    ),
    "duration_before_order_histogram": (
        metrics.duration_before_order_histogram,
        metrics_sql.DURATION_BEFORE_ORDER_HISTOGRAM_SQL,
    ),
    "order_metrics_by_timeout": (metrics.order_metrics_by_timeout, metrics_sql.ORDER_METRICS_BY_TIMEOUT_SQL),
    "order_metrics_by_week": (metrics.order_metrics_by_week, metrics_sql.ORDER_METRICS_BY_WEEK_SQL),
    "order_metrics_by_device_policy": (
        metrics.order_metrics_by_device_policy,
        quality_sql.ORDER_METRICS_BY_DEVICE_POLICY_SQL,
    ),
    "device_policy_comparison": (metrics.device_policy_comparison, quality_sql.DEVICE_POLICY_COMPARISON_SQL),
    "shared_events_order_metrics": (metrics.shared_events_order_metrics, study_sql.SHARED_EVENTS_ORDER_METRICS_SQL),
    "session_table": (metrics.session_table, metrics_sql.SESSION_TABLE_SQL),
    "duration_by_referrer": (metrics.duration_by_referrer, metrics_sql.DURATION_BY_REFERRER_SQL),
    "referrer_conversion": (metrics.referrer_conversion, metrics_sql.REFERRER_CONVERSION_SQL),
    "daily_session_stats": (metrics.daily_session_stats, metrics_sql.DAILY_SESSION_STATS_SQL),
    "cross_day_sessions": (metrics.cross_day_sessions, metrics_sql.CROSS_DAY_SESSIONS_SQL),
    "visits_between_orders": (metrics.visits_between_orders, metrics_sql.VISITS_BETWEEN_ORDERS_SQL),
    "top_customers_by_events": (metrics.top_customers_by_events, metrics_sql.TOP_CUSTOMERS_BY_EVENTS_SQL),
    "event_gaps": (study.event_gaps, study_sql.EVENT_GAPS_SQL),
    "gap_histogram": (study.gap_histogram, study_sql.GAP_HISTOGRAM_SQL),
    "shared_events_gap_histogram": (study.shared_events_gap_histogram, study_sql.SHARED_EVENTS_GAP_HISTOGRAM_SQL),
    "duration_histogram": (study.duration_histogram, study_sql.DURATION_HISTOGRAM_SQL),
    "timeout_sweep": (study.timeout_sweep, study_sql.TIMEOUT_SWEEP_SQL),
    "timeout_study": (study.timeout_study, study_sql.TIMEOUT_STUDY_SQL),
    "timeout_comparison": (study.timeout_comparison, study_sql.TIMEOUT_COMPARISON_SQL),
    "timeout_stability_search": (study.timeout_stability_search, study_sql.TIMEOUT_STABILITY_SEARCH_SQL),
    "device_switch_gap_histogram": (study.device_switch_gap_histogram, study_sql.DEVICE_SWITCH_GAP_HISTOGRAM_SQL),
    "parse_event_lines": (ingest.parse_event_lines, ingest_sql.PARSE_EVENT_LINES_SQL),
    "clean_line_events": (ingest.clean_line_events, ingest_sql.CLEAN_LINE_EVENTS_SQL),
    "rejected_lines": (ingest.rejected_lines, ingest_sql.REJECTED_LINES_SQL),
    "ingest_audit": (ingest.ingest_audit, ingest_sql.INGEST_AUDIT_SQL),
    "landing_file_check": (ingest.landing_file_check, ingest_sql.LANDING_FILE_CHECK_SQL),
    "event_type_profile": (quality.event_type_profile, quality_sql.EVENT_TYPE_PROFILE_SQL),
    "repeated_ids": (quality.repeated_ids, quality_sql.REPEATED_IDS_SQL),
    "merge_event_versions": (quality.merge_event_versions, quality_sql.MERGE_EVENT_VERSIONS_SQL),
    "late_arrivals": (quality.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
    "identification_by_day": (quality.identification_by_day, quality_sql.IDENTIFICATION_BY_DAY_SQL),
    "csv_export": (exports.csv_export, quality_sql.CSV_EXPORT_SQL),
    "partitioned_event_export": (exports.partitioned_event_export, quality_sql.PARTITIONED_EVENT_EXPORT_SQL),
    "sessionize_by_device": (exports.sessionize_by_device, quality_sql.SESSIONIZE_BY_DEVICE_SQL),
    "sessionize_hybrid": (exports.sessionize_hybrid, quality_sql.SESSIONIZE_HYBRID_SQL),
    "page_exit_rates": (journeys.page_exit_rates, journeys_sql.PAGE_EXIT_RATES_SQL),
    "sessions_per_customer_distribution": (
        journeys.sessions_per_customer_distribution,
        journeys_sql.SESSIONS_PER_CUSTOMER_DISTRIBUTION_SQL,
    ),
    "conversion_by_session_number": (journeys.conversion_by_session_number, journeys_sql.CONVERSION_BY_SESSION_NUMBER_SQL),
    "search_queries_before_purchase": (
        journeys.search_queries_before_purchase,
        journeys_sql.SEARCH_QUERIES_BEFORE_PURCHASE_SQL,
    ),
    "session_revenue": (shop.session_revenue, shop_sql.SESSION_REVENUE_SQL),
    "referrer_revenue": (shop.referrer_revenue, shop_sql.REFERRER_REVENUE_SQL),
    "referrer_attribution": (shop.referrer_attribution, shop_sql.REFERRER_ATTRIBUTION_SQL),
    "order_reconciliation": (shop.order_reconciliation, shop_sql.ORDER_RECONCILIATION_SQL),
    "purchase_funnel": (shop.purchase_funnel, shop_sql.PURCHASE_FUNNEL_SQL),
    "abandoned_carts": (shop.abandoned_carts, shop_sql.ABANDONED_CARTS_SQL),
    "recommendation_performance": (shop.recommendation_performance, shop_sql.RECOMMENDATION_PERFORMANCE_SQL),
    "related_products": (shop.related_products, shop_sql.RELATED_PRODUCTS_SQL),
    "weekly_retention": (shop.weekly_retention, shop_sql.WEEKLY_RETENTION_SQL),
    "identify_anonymous_events": (shop.identify_anonymous_events, shop_sql.IDENTIFY_ANONYMOUS_EVENTS_SQL),
    "time_to_first_purchase": (shop.time_to_first_purchase, shop_sql.TIME_TO_FIRST_PURCHASE_SQL),
    "order_items": (shop.order_items, shop_sql.ORDER_ITEMS_SQL),
    "product_performance": (shop.product_performance, shop_sql.PRODUCT_PERFORMANCE_SQL),
    "customer_value_scores": (shop.customer_value_scores, shop_sql.CUSTOMER_VALUE_SCORES_SQL),
    "session_path_transitions": (journeys.session_path_transitions, journeys_sql.SESSION_PATH_TRANSITIONS_SQL),
}

TABLES = ["shop_events", "feed_lines", "feed_files", "shop_orders", "events"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if request.param == "odd" and not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = JOBS[name]
    got = job(spark, folder)
    expected = _duck(folder).execute(sql).fetchall()
    assert_same_rows(got.collect(), expected)
