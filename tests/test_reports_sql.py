"""Every batch report with a SQL statement of its result equals that SQL's
result in DuckDB, on the regular tables and on the ones with dirt."""

import pytest

from cardflow.plans import export, feed, gold, layers, quality, rates, volume
from tests.compare import assert_same

CASES = [
    (gold.fraud_by_card, gold.FRAUD_BY_CARD_SQL),
    (gold.fraud_by_mcc, gold.FRAUD_BY_MCC_SQL),
    (gold.fraud_by_card_mcc, gold.FRAUD_BY_CARD_MCC_SQL),
    (gold.fraud_by_user_card, gold.FRAUD_BY_USER_CARD_SQL),
    (gold.fraud_by_card_vnd, gold.FRAUD_BY_CARD_VND_SQL),
    (gold.top_merchants_by_fraud_loss, gold.TOP_MERCHANTS_BY_FRAUD_LOSS_SQL),
    (gold.top_cards_by_fraud_loss, gold.TOP_CARDS_BY_FRAUD_LOSS_SQL),
    (gold.merchant_fraud_rank_by_mcc, gold.MERCHANT_FRAUD_RANK_BY_MCC_SQL),
    (volume.hourly_volume, volume.HOURLY_VOLUME_SQL),
    (volume.hourly_volume_by_route, volume.HOURLY_VOLUME_BY_ROUTE_SQL),
    (volume.daily_fraud_summary, volume.DAILY_FRAUD_SUMMARY_SQL),
    (volume.user_daily_spend_vnd, volume.USER_DAILY_SPEND_VND_SQL),
    (volume.card_usage_summary, volume.CARD_USAGE_SUMMARY_SQL),
    (volume.merchant_daily_volume, volume.MERCHANT_DAILY_VOLUME_SQL),
    (volume.rolling_7d_fraud_loss, volume.ROLLING_7D_FRAUD_LOSS_SQL),
    (volume.fraud_rate_by_hour_of_day, volume.FRAUD_RATE_BY_HOUR_OF_DAY_SQL),
    (volume.fraud_rate_by_mcc, volume.FRAUD_RATE_BY_MCC_SQL),
    (volume.fraud_rate_by_entry_mode, volume.FRAUD_RATE_BY_ENTRY_MODE_SQL),
    (volume.fraud_by_merchant_state, volume.FRAUD_BY_MERCHANT_STATE_SQL),
    (volume.error_type_counts, volume.ERROR_TYPE_COUNTS_SQL),
    (volume.merchant_volume_spikes, volume.MERCHANT_VOLUME_SPIKES_SQL),
    (quality.silver_projection, quality.SILVER_PROJECTION_SQL),
    (layers.transaction_parse, layers.TRANSACTION_PARSE_SQL),
    (layers.amount_parse, layers.AMOUNT_PARSE_SQL),
    (layers.currency_convert, layers.CURRENCY_CONVERT_SQL),
    (layers.latest_rate_join, layers.LATEST_RATE_JOIN_SQL),
    (layers.fraud_filter, layers.FRAUD_FILTER_SQL),
    (layers.safe_filter, layers.SAFE_FILTER_SQL),
    (layers.rate_table_scan, layers.RATE_TABLE_SCAN_SQL),
    (quality.transaction_event_time, quality.TRANSACTION_EVENT_TIME_SQL),
    (quality.label_values_audit, quality.LABEL_VALUES_AUDIT_SQL),
    (quality.parse_quality_report, quality.PARSE_QUALITY_REPORT_SQL),
    (quality.layer_reconciliation, quality.LAYER_RECONCILIATION_SQL),
    (quality.unrouted_quarantine, quality.UNROUTED_QUARANTINE_SQL),
    (rates.latest_rate, rates.LATEST_RATE_SQL),
    (rates.rate_daily_stats, rates.RATE_DAILY_STATS_SQL),
    (rates.rate_series_clean, rates.RATE_SERIES_CLEAN_SQL),
    (rates.rate_from_json, rates.RATE_FROM_JSON_SQL),
    (rates.hourly_rate_series, rates.HOURLY_RATE_SERIES_SQL),
    (feed.message_redelivery_report, feed.MESSAGE_REDELIVERY_REPORT_SQL),
    (feed.sequence_gap_check, feed.SEQUENCE_GAP_CHECK_SQL),
    (feed.duplicate_body_report, feed.DUPLICATE_BODY_REPORT_SQL),
    (feed.arrival_throughput_per_minute, feed.ARRIVAL_THROUGHPUT_PER_MINUTE_SQL),
    (export.csv_malformed_lines, export.CSV_MALFORMED_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_report_matches_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_same(job(spark, root), root, sql)
