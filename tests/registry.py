"""Named jobs of the library, for tests that run each against its reference SQL."""

from fxcorridor.plans import (audits, deliveries, loads, markets, models, rates, releases, repricing, routes, sender_sketches,
                             senders, state, streams, treasury, volumes)

JOBS = {
    "best_conversion_routes_daily": routes.best_conversion_routes_daily,
    "partner_repricing_days": repricing.partner_repricing_days,
    "currency_value_at_risk_daily": treasury.currency_value_at_risk_daily,
    "streaming_overdue_payment_alerts": streams.streaming_overdue_payment_alerts,
    "payment_audit_sample": audits.payment_audit_sample,
    "corridor_rate_change_attribution": audits.corridor_rate_change_attribution,
    "verified_report_release": releases.verified_report_release,
    "active_senders_by_window": sender_sketches.active_senders_by_window,
    "daily_weighted_rate": rates.daily_weighted_rate,
    "period_weighted_rate": rates.period_weighted_rate,
    "hourly_weighted_rate": rates.hourly_weighted_rate,
    "rolling_7day_weighted_rate": rates.rolling_7day_weighted_rate,
    "period_to_date_weighted_rate": rates.period_to_date_weighted_rate,
    "day_over_day_rate_change": rates.day_over_day_rate_change,
    "corridor_rate_volatility": rates.corridor_rate_volatility,
    "daily_base_weighted_rate": rates.daily_base_weighted_rate,
    "daily_usd_weighted_rate": rates.daily_usd_weighted_rate,
    "daily_standard_volume": volumes.daily_standard_volume,
    "period_standard_volume": volumes.period_standard_volume,
    "daily_inverse_volume": volumes.daily_inverse_volume,
    "period_inverse_volume": volumes.period_inverse_volume,
    "daily_directional_weighted_amount": volumes.daily_directional_weighted_amount,
    "implied_weighted_amount": volumes.implied_weighted_amount,
    "daily_implied_weighted_rate": volumes.daily_implied_weighted_rate,
    "partner_daily_weighted_rate": volumes.partner_daily_weighted_rate,
    "usd_rate_fit": models.usd_rate_fit,
    "currency_link_components": models.currency_link_components,
    "sender_segments": models.sender_segments,
    "rate_anomaly_model": models.rate_anomaly_model,
    "daily_volume_forecast": models.daily_volume_forecast,
    "corridor_liquidity_needs": models.corridor_liquidity_needs,
    "triangular_cross_rate_gap": markets.triangular_cross_rate_gap,
    "incremental_curated_load": loads.incremental_curated_load,
    "daily_report_backfill": loads.daily_report_backfill,
    "new_senders_daily": senders.new_senders_daily,
    "sender_weekly_retention": senders.sender_weekly_retention,
    "sender_sessions": senders.sender_sessions,
    "possible_double_payments": senders.possible_double_payments,
    "heavy_senders_approx": senders.heavy_senders_approx,
    "partner_corridor_share_monthly": senders.partner_corridor_share_monthly,
    "daily_weighted_median_rate": senders.daily_weighted_median_rate,
    "channel_mix_daily": markets.channel_mix_daily,
    "reversal_netting": markets.reversal_netting,
    "volume_rollup": markets.volume_rollup,
    "corridor_daily_usd_volume": markets.corridor_daily_usd_volume,
    "approx_distinct_senders_daily": markets.approx_distinct_senders_daily,
    "processing_latency_quantiles": markets.processing_latency_quantiles,
    "approx_rate_quantiles_daily": markets.approx_rate_quantiles_daily,
    "top_senders_by_corridor": markets.top_senders_by_corridor,
    "sender_share_daily": markets.sender_share_daily,
    "currency_net_position_daily": markets.currency_net_position_daily,
    "fee_shortfall_daily": markets.fee_shortfall_daily,
    "partner_margin_vs_mid": markets.partner_margin_vs_mid,
    "rate_outlier_lines": markets.rate_outlier_lines,
    "inverted_rate_quotes": markets.inverted_rate_quotes,
    "streaming_daily_weighted_rate": streams.streaming_daily_weighted_rate,
    "streaming_daily_weighted_rate_deduplicated": streams.streaming_daily_weighted_rate_deduplicated,
    "streaming_hourly_corridor_volume": streams.streaming_hourly_corridor_volume,
    "streaming_latest_state": streams.streaming_latest_state,
    "streaming_sender_velocity_alerts": streams.streaming_sender_velocity_alerts,
    "streaming_file_arrival_monitor": streams.streaming_file_arrival_monitor,
    "streaming_late_line_alerts": streams.streaming_late_line_alerts,
    "payment_latest_state": state.payment_latest_state,
    "payment_status_history": state.payment_status_history,
    "daily_weighted_rate_deduplicated": state.daily_weighted_rate_deduplicated,
    "failure_rate_daily": state.failure_rate_daily,
    "status_transition_counts": state.status_transition_counts,
    "pending_resolution_time": state.pending_resolution_time,
    "delivery_control_check": deliveries.delivery_control_check,
    "partner_settlement_statement": deliveries.partner_settlement_statement,
    "report_backfill_audit": deliveries.report_backfill_audit,
    "published_rate_restatements": deliveries.published_rate_restatements,
    "failed_payment_recovery": senders.failed_payment_recovery,
}
