"""Compare every built-in query that has a SQL equivalent against its DuckDB reference result."""

from __future__ import annotations

from tests.runs import Query, parametrize_datasets
from triplake.queries import (
    audits,
    audits_sql,
    csv_files,
    csv_files_sql,
    daily_report,
    daily_report_sql,
    loads,
    loads_sql,
    questions,
    questions_sql,
    reports,
    reports_sql,
    rides,
    rides_sql,
    star_schema,
    star_schema_sql,
)

REFERENCE_SQL: dict[Query, str] = {
    star_schema.monthly_zone_revenue: star_schema_sql.MONTHLY_ZONE_REVENUE,
    star_schema.stage_yellow_trips: star_schema_sql.STAGED_YELLOW_TRIPS,
    star_schema.stage_green_trips: star_schema_sql.STAGED_GREEN_TRIPS,
    star_schema.stage_fhv_trips: star_schema_sql.STAGED_FHV_TRIPS,
    star_schema.trip_fact_build: star_schema_sql.TRIP_FACT,
    star_schema.trip_fact_incremental: star_schema_sql.INCREMENTAL_TRIP_FACT,
    star_schema.trip_fact_lookback_merge: star_schema_sql.LOOKBACK_TRIP_FACT,
    star_schema.trip_fact_schema_evolution: star_schema_sql.EVOLVED_TRIP_FACT,
    star_schema.incremental_drift_audit: star_schema_sql.FACT_DRIFT,
    star_schema.monthly_revenue_refresh: star_schema_sql.REFRESHED_ZONE_REVENUE,
    star_schema.vendor_dimension: star_schema_sql.VENDOR_DIMENSION,
    star_schema.star_schema_data_tests: star_schema_sql.DATA_TEST_RESULTS,
    star_schema.source_freshness: star_schema_sql.SOURCE_FRESHNESS,
    star_schema.dev_window_build: star_schema_sql.DEV_TRIP_FACT,
    daily_report.interval_stage_yellow: daily_report_sql.LATEST_YELLOW_TRIPS,
    daily_report.interval_stage_green: daily_report_sql.LATEST_GREEN_TRIPS,
    daily_report.interval_stage_fhv: daily_report_sql.LATEST_FHV_TRIPS,
    daily_report.interval_reprocess: daily_report_sql.REPROCESSED_YELLOW_TRIPS,
    daily_report.daily_trips_report: daily_report_sql.DAILY_REPORT,
    daily_report.daily_report_catchup: daily_report_sql.CAUGHT_UP_REPORT,
    daily_report.interval_quality_checks: daily_report_sql.QUALITY_CHECK_RESULTS,
    csv_files.csv_warehouse_load: csv_files_sql.RAW_TABLES,
    csv_files.monthly_csv_merge_load: csv_files_sql.MERGED_FILES,
    csv_files.month_range_append_ingest: csv_files_sql.INGESTION_INVENTORY,
    csv_files.csv_to_daily_report: csv_files_sql.REPORT_FROM_FILES,
    csv_files.csv_column_profile: csv_files_sql.COLUMN_PROFILE,
    csv_files.csv_reject_report: csv_files_sql.REJECTED_LINES,
    csv_files.csv_file_sizes: csv_files_sql.FILE_SIZES,
    loads.monthly_merge_backfill: loads_sql.BACKFILL_LOG,
    loads.trip_corrections_upsert: loads_sql.UPSERTED_TRIPS,
    loads.trip_delete_insert: loads_sql.REPLACED_TRIPS,
    loads.lookup_tables_load: loads_sql.ZONE_DIMENSION,
    loads.partitioned_trip_table: loads_sql.DROPOFF_DATE_INVENTORY,
    loads.distinct_vendors_in_range: loads_sql.VENDORS_IN_RANGE,
    loads.yellow_rewrite_profile: loads_sql.YELLOW_PROFILE,
    loads.paged_api_load: loads_sql.LISTED_TRIPS,
    loads.paged_api_summary: loads_sql.LISTING_SUMMARY,
    rides.ride_message_decode: rides_sql.DECODED_MESSAGES,
    rides.stream_zone_revenue_5min: rides_sql.ZONE_REVENUE,
    rides.stream_hourly_tips: rides_sql.HOURLY_TIPS,
    rides.stream_borough_hourly_revenue: rides_sql.BOROUGH_HOURLY_REVENUE,
    rides.stream_global_sessions: rides_sql.CITYWIDE_SESSIONS,
    rides.stream_zone_sessions: rides_sql.ZONE_SESSIONS,
    rides.stream_long_ride_counter: rides_sql.RIDE_COUNTERS,
    rides.stream_dedup_rides: rides_sql.DISTINCT_RIDES,
    rides.stream_trip_upsert: daily_report_sql.LATEST_GREEN_TRIPS_OF_ANY_DATE,
    rides.stream_restart_late_drop: rides_sql.ZONE_REVENUE_AFTER_RESTART,
    rides.ride_lateness_audit: rides_sql.LATENESS_BY_DELAY,
    rides.peak_ride_windows: rides_sql.PEAK_WINDOWS,
    questions.short_trip_count: questions_sql.SHORT_TRIP_COUNT,
    questions.longest_trip_per_day: questions_sql.LONGEST_TRIP_PER_DAY,
    questions.top_zone_by_distance_on_day: questions_sql.TOP_ZONE_BY_DISTANCE,
    questions.top_tip_dropoff_zone: questions_sql.BEST_TIPPED_TRIP,
    questions.rows_by_file_period: questions_sql.ROWS_BY_FILE_PERIOD,
    questions.zero_fare_count: questions_sql.ZERO_FARE_COUNT,
    questions.pickup_zone_frequency: questions_sql.PICKUP_ZONE_FREQUENCY,
    questions.annual_green_revenue_by_zone: questions_sql.ANNUAL_GREEN_REVENUE,
    questions.green_trips_in_month: questions_sql.GREEN_TRIPS_IN_MONTH,
    reports.borough_flow_matrix: reports_sql.BOROUGH_FLOWS,
    reports.top_routes_by_month: reports_sql.TOP_ROUTES,
    reports.monthly_payment_mix: reports_sql.PAYMENT_MIX,
    reports.hourly_demand_profile: reports_sql.HOURLY_DEMAND,
    reports.vendor_scorecard: reports_sql.VENDOR_SCORECARD,
    reports.zone_revenue_growth: reports_sql.ZONE_REVENUE_GROWTH,
    reports.zone_service_share: reports_sql.ZONE_SERVICE_SHARE,
    reports.fhv_base_activity: reports_sql.BASE_ACTIVITY,
    star_schema.stored_revenue_report: star_schema_sql.REQUESTED_REVENUE,
    csv_files.csv_inferred_load: csv_files_sql.INFERRED_COLUMNS,
    csv_files.csv_to_revenue_mart: csv_files_sql.MART_AFTER_TWO_CYCLES,
    rides.trip_replay_live_revenue: rides_sql.REPLAYED_ZONE_REVENUE,
    audits.trip_quarantine_split: audits_sql.QUARANTINE,
    audits.raw_value_checks: audits_sql.RAW_VALUE_CHECKS,
    audits.orphan_reference_report: audits_sql.ORPHAN_VALUES,
    audits.safe_cast_audit: audits_sql.LOOSE_CODE_OUTCOMES,
    audits.duplicate_key_profile: audits_sql.KEY_PROFILE,
    audits.row_hash_collisions: audits_sql.ROW_HASH_COLLISIONS,
    audits.trip_count_reconciliation: audits_sql.TRIP_COUNT_RECONCILIATION,
    audits.lookback_coverage_audit: audits_sql.LOOKBACK_COVERAGE,
    audits.monthly_refund_audit: audits_sql.MONTHLY_REFUNDS,
}


@parametrize_datasets(*REFERENCE_SQL)
def test_result_matches_sql(result):
    result.assert_matches(REFERENCE_SQL[result.query])
