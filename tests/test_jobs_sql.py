"""Each job with reference SQL equals that SQL over the stored tables."""

import pytest

from fleetlake.plans import cells, kv, messages, reports, telemetry, text, vehicles
from tests.helpers import assert_same, duck

CASES = [
    (telemetry.catalog_scan_job, telemetry.CATALOG_SCAN_SQL),
    (telemetry.cell_project_job, telemetry.CELL_PROJECT_SQL),
    (telemetry.rowkey_range_scan, telemetry.ROWKEY_RANGE_SCAN_SQL),
    (telemetry.vehicle_day_scan, telemetry.VEHICLE_DAY_SCAN_SQL),
    (telemetry.time_range_rows, telemetry.TIME_RANGE_ROWS_SQL),
    (telemetry.map_table_read, telemetry.MAP_TABLE_READ_SQL),
    (messages.message_rowkey, messages.MESSAGE_ROWKEY_SQL),
    (text.line_tokens, text.LINE_TOKENS_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (telemetry.map_range_rows, telemetry.MAP_RANGE_ROWS_SQL),
    (telemetry.rowkey_bound_count, telemetry.ROWKEY_BOUND_COUNT_SQL),
    (telemetry.rowkey_like_count, telemetry.ROWKEY_LIKE_COUNT_SQL),
    (telemetry.telemetry_day_count, telemetry.TELEMETRY_DAY_COUNT_SQL),
    (telemetry.telemetry_day_count_sql, telemetry.TELEMETRY_DAY_COUNT_SQL_SQL),
    (telemetry.telemetry_daily_counts, telemetry.TELEMETRY_DAILY_COUNTS_SQL),
    (telemetry.telemetry_event_day_counts, telemetry.TELEMETRY_EVENT_DAY_COUNTS_SQL),
    (telemetry.telemetry_task_counts, telemetry.TELEMETRY_TASK_COUNTS_SQL),
    (telemetry.telemetry_vehicle_counts, telemetry.TELEMETRY_VEHICLE_COUNTS_SQL),
    (telemetry.telemetry_hourly_vehicle_counts, telemetry.TELEMETRY_HOURLY_VEHICLE_COUNTS_SQL),
    (telemetry.telemetry_latest_per_vehicle, telemetry.TELEMETRY_LATEST_PER_VEHICLE_SQL),
    (telemetry.telemetry_rowkey_compose, telemetry.TELEMETRY_ROWKEY_COMPOSE_SQL),
    (telemetry.telemetry_quarantine, telemetry.TELEMETRY_QUARANTINE_SQL),
    (telemetry.telemetry_device_mismatch, telemetry.TELEMETRY_DEVICE_MISMATCH_SQL),
    (telemetry.qualifier_inventory, telemetry.QUALIFIER_INVENTORY_SQL),
    (telemetry.wide_to_cells, telemetry.WIDE_TO_CELLS_SQL),
    (telemetry.telemetry_clock_drift, telemetry.TELEMETRY_CLOCK_DRIFT_SQL),
    (messages.payload_reject_summary, messages.PAYLOAD_REJECT_SUMMARY_SQL),
    (vehicles.vehicle_registry_read, vehicles.VEHICLE_REGISTRY_READ_SQL),
    (vehicles.vehicle_key_md5, vehicles.VEHICLE_KEY_MD5_SQL),
    (vehicles.vehicle_name_prefix, vehicles.VEHICLE_NAME_PREFIX_SQL),
    (vehicles.vehicle_name_prefix_ci, vehicles.VEHICLE_NAME_PREFIX_CI_SQL),
    (vehicles.region_layout_scan, vehicles.REGION_LAYOUT_SCAN_SQL),
    (vehicles.layout_time_scan, vehicles.LAYOUT_TIME_SCAN_SQL),
    (vehicles.vehicle_split_keys, vehicles.VEHICLE_SPLIT_KEYS_SQL),
    (vehicles.region_assign, vehicles.REGION_ASSIGN_SQL),
    (vehicles.region_row_counts, vehicles.REGION_ROW_COUNTS_SQL),
    (vehicles.region_balanced_boundaries, vehicles.REGION_BALANCED_BOUNDARIES_SQL),
    (vehicles.region_layout_write, vehicles.REGION_LAYOUT_WRITE_SQL),
    (vehicles.vehicle_presplit_table, vehicles.VEHICLE_PRESPLIT_TABLE_SQL),
    (vehicles.vehicle_telemetry_counts, vehicles.VEHICLE_TELEMETRY_COUNTS_SQL),
    (vehicles.vehicles_without_telemetry, vehicles.VEHICLES_WITHOUT_TELEMETRY_SQL),
    (vehicles.telemetry_unknown_vehicles, vehicles.TELEMETRY_UNKNOWN_VEHICLES_SQL),
    (cells.wide_put_fold, cells.WIDE_PUT_FOLD_SQL),
    (cells.cell_write_conflicts, cells.CELL_WRITE_CONFLICTS_SQL),
    (cells.cells_to_wide, cells.CELLS_TO_WIDE_SQL),
    (cells.wide_merge_cells, cells.WIDE_MERGE_CELLS_SQL),
    (messages.message_dedup, messages.MESSAGE_DEDUP_SQL),
    (messages.param_lookup_join, messages.PARAM_LOOKUP_JOIN_SQL),
    (messages.message_scale_cells, messages.MESSAGE_SCALE_CELLS_SQL),
    (messages.until_offsets, messages.UNTIL_OFFSETS_SQL),
    (messages.offsets_load, messages.OFFSETS_LOAD_SQL),
    (messages.offset_gaps, messages.OFFSET_GAPS_SQL),
    (messages.consumer_lag, messages.CONSUMER_LAG_SQL),
    (messages.late_messages, messages.LATE_MESSAGES_SQL),
    (messages.message_hourly_throughput, messages.MESSAGE_HOURLY_THROUGHPUT_SQL),
    (messages.device_registry_join, messages.DEVICE_REGISTRY_JOIN_SQL),
    (kv.kv_hash_read, kv.KV_HASH_READ_SQL),
    (kv.kv_pattern_scan, kv.KV_PATTERN_SCAN_SQL),
    (kv.kv_to_map, kv.KV_TO_MAP_SQL),
    (kv.kv_hash_upsert, kv.KV_HASH_UPSERT_SQL),
    (kv.offset_commit_history, kv.OFFSET_COMMIT_HISTORY_SQL),
    (text.text_lines_read, text.TEXT_LINES_READ_SQL),
    (kv.device_vehicle_history, kv.DEVICE_VEHICLE_HISTORY_SQL),
    (messages.message_scale_asof, messages.MESSAGE_SCALE_ASOF_SQL),
    (reports.telemetry_typed_table, reports.TELEMETRY_TYPED_TABLE_SQL),
    (reports.vehicle_daily_report, reports.VEHICLE_DAILY_REPORT_SQL),
    (vehicles.region_layout_merge, vehicles.REGION_LAYOUT_MERGE_SQL),
    (vehicles.device_record_lookup, vehicles.DEVICE_RECORD_LOOKUP_SQL),
    (vehicles.device_fitting_check, vehicles.DEVICE_FITTING_CHECK_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf001, con, job, sql):
    assert_same(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job,sql", [
    (telemetry.telemetry_daily_counts, telemetry.TELEMETRY_DAILY_COUNTS_SQL),
    (telemetry.telemetry_quarantine, telemetry.TELEMETRY_QUARANTINE_SQL),
    (messages.message_dedup, messages.MESSAGE_DEDUP_SQL),
    (messages.offset_gaps, messages.OFFSET_GAPS_SQL),
    (messages.late_messages, messages.LATE_MESSAGES_SQL),
    (kv.kv_hash_upsert, kv.KV_HASH_UPSERT_SQL),
    (cells.cell_write_conflicts, cells.CELL_WRITE_CONFLICTS_SQL),
    (kv.device_vehicle_history, kv.DEVICE_VEHICLE_HISTORY_SQL),
    (messages.message_scale_asof, messages.MESSAGE_SCALE_ASOF_SQL),
    (reports.telemetry_typed_table, reports.TELEMETRY_TYPED_TABLE_SQL),
    (reports.vehicle_daily_report, reports.VEHICLE_DAILY_REPORT_SQL),
    (vehicles.region_layout_merge, vehicles.REGION_LAYOUT_MERGE_SQL),
    (vehicles.device_record_lookup, vehicles.DEVICE_RECORD_LOOKUP_SQL),
    (vehicles.device_fitting_check, vehicles.DEVICE_FITTING_CHECK_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_equals_sql_on_odd_rows(spark, data_root, job, sql):
    import os

    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(job(spark, odd), duck(odd), sql)
