"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardflow.plans import export, feed, gold, investigation, layers, model, quality, rates, serving, streams, volume

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # layer operators
    "csv_scan": layers.csv_scan,
    "json_encode": layers.json_encode,
    "message_publish": layers.message_publish,
    "body_decode": layers.body_decode,
    "transaction_parse": layers.transaction_parse,
    "column_rename": layers.column_rename,
    "amount_parse": layers.amount_parse,
    "currency_convert": layers.currency_convert,
    "latest_rate_join": layers.latest_rate_join,
    "fraud_filter": layers.fraud_filter,
    "safe_filter": layers.safe_filter,
    "rate_table_scan": layers.rate_table_scan,
    "silver_projection": quality.silver_projection,
    # fraud loss
    "fraud_by_card": gold.fraud_by_card,
    "fraud_by_mcc": gold.fraud_by_mcc,
    "fraud_by_card_mcc": gold.fraud_by_card_mcc,
    "fraud_by_user_card": gold.fraud_by_user_card,
    "fraud_by_card_vnd": gold.fraud_by_card_vnd,
    "top_merchants_by_fraud_loss": gold.top_merchants_by_fraud_loss,
    "top_cards_by_fraud_loss": gold.top_cards_by_fraud_loss,
    "merchant_fraud_rank_by_mcc": gold.merchant_fraud_rank_by_mcc,
    "daily_fraud_summary": volume.daily_fraud_summary,
    "rolling_7d_fraud_loss": volume.rolling_7d_fraud_loss,
    # volume and mix
    "hourly_volume": volume.hourly_volume,
    "hourly_volume_by_route": volume.hourly_volume_by_route,
    "user_daily_spend_vnd": volume.user_daily_spend_vnd,
    "card_usage_summary": volume.card_usage_summary,
    "merchant_daily_volume": volume.merchant_daily_volume,
    "merchant_volume_spikes": volume.merchant_volume_spikes,
    "rolling_card_activity": volume.rolling_card_activity,
    "fraud_rate_by_hour_of_day": volume.fraud_rate_by_hour_of_day,
    "fraud_rate_by_mcc": volume.fraud_rate_by_mcc,
    "fraud_rate_by_entry_mode": volume.fraud_rate_by_entry_mode,
    "fraud_by_merchant_state": volume.fraud_by_merchant_state,
    "error_type_counts": volume.error_type_counts,
    "approx_distinct_cards_by_merchant": volume.approx_distinct_cards_by_merchant,
    "approx_amount_quantiles_by_mcc": volume.approx_amount_quantiles_by_mcc,
    # quality
    "transaction_event_time": quality.transaction_event_time,
    "label_values_audit": quality.label_values_audit,
    "parse_quality_report": quality.parse_quality_report,
    "layer_reconciliation": quality.layer_reconciliation,
    "unrouted_quarantine": quality.unrouted_quarantine,
    "quarantine_reprocess": quality.quarantine_reprocess,
    # rates
    "latest_rate": rates.latest_rate,
    "rate_from_json": rates.rate_from_json,
    "rate_from_html": rates.rate_from_html,
    "rate_resolve": rates.rate_resolve,
    "crawler_outcomes_daily": rates.crawler_outcomes_daily,
    "api_html_rate_spread": rates.api_html_rate_spread,
    "rate_json_html_agreement": rates.rate_json_html_agreement,
    "rate_refresh_gaps": rates.rate_refresh_gaps,
    "rate_daily_stats": rates.rate_daily_stats,
    "rate_series_clean": rates.rate_series_clean,
    "hourly_rate_series": rates.hourly_rate_series,
    "rate_crawl_append": rates.rate_crawl_append,
    "rate_history_upsert": rates.rate_history_upsert,
    "asof_rate_convert": rates.asof_rate_convert,
    "fraud_loss_vnd_asof_daily": rates.fraud_loss_vnd_asof_daily,
    # feed audits
    "message_redelivery_report": feed.message_redelivery_report,
    "sequence_gap_check": feed.sequence_gap_check,
    "duplicate_body_report": feed.duplicate_body_report,
    "late_arrival_report": feed.late_arrival_report,
    "arrival_throughput_per_minute": feed.arrival_throughput_per_minute,
    "approx_arrival_lag_quantiles": feed.approx_arrival_lag_quantiles,
    "future_dated_messages": feed.future_dated_messages,
    "feed_schema_drift": feed.feed_schema_drift,
    "fraud_loss_restatement": feed.fraud_loss_restatement,
    "card_amount_outliers": feed.card_amount_outliers,
    # export files
    "csv_malformed_lines": export.csv_malformed_lines,
    "csv_file_publish": export.csv_file_publish,
    "csv_history_load": export.csv_history_load,
    # investigation
    "common_point_of_purchase": investigation.common_point_of_purchase,
    "card_history_features": investigation.card_history_features,
    "card_state_jumps": investigation.card_state_jumps,
    "card_testing_purchases": investigation.card_testing_purchases,
    "fraud_rule_scorecard": investigation.fraud_rule_scorecard,
    "fraud_card_merchant_components": investigation.fraud_card_merchant_components,
    "fraud_classifier_train": model.fraud_classifier_train,
    # serving
    "bronze_replay": serving.bronze_replay,
    "gold_publish": serving.gold_publish,
    "gold_merge_by_card": serving.gold_merge_by_card,
    "gold_version_changes": serving.gold_version_changes,
    # streams over a replay of the stored feed
    "message_stream_scan": streams.message_stream_scan,
    "table_stream_scan": streams.table_stream_scan,
    "bronze_ingest": streams.bronze_ingest,
    "silver_route": streams.silver_route,
    "stream_fraud_by_card": streams.stream_fraud_by_card,
    "medallion_run": streams.medallion_run,
    "stream_hourly_volume": streams.stream_hourly_volume,
    "stream_card_sessions": streams.stream_card_sessions,
    "card_velocity_sliding": streams.card_velocity_sliding,
    "stream_approx_distinct_users_hourly": streams.stream_approx_distinct_users_hourly,
    "hourly_volume_watermarked": streams.hourly_volume_watermarked,
    "fraud_score_stream": streams.fraud_score_stream,
    "silver_live_rate": streams.silver_live_rate,
    "refreshing_rate_join": streams.refreshing_rate_join,
    "purchases_after_fraud": streams.purchases_after_fraud,
}
