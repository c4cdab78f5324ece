"""Registry of batch jobs by name. Each takes (spark, data_dir) and optional settings, and returns a DataFrame."""

from cardsieve.analytics import (
    amounts,
    breakdowns,
    customers,
    merchants,
    significance,
    standing,
    trends,
)
from cardsieve.detection import card_rules, history, incidents, networks, review
from cardsieve.models import forecast, supervised, unsupervised
from cardsieve.plans import (
    corrections,
    incremental,
    optimized,
    reporting,
    validation,
    verdicts,
)
from cardsieve.quality import accounts, copies, keys, timeliness, values
from cardsieve.sources import csv_lines, json_documents

JOBS = {
    job.__name__: job
    for job in (
        # Recurring reports
        standing.overall_fraud_rate,
        standing.fraud_rate_by_category,
        standing.fraud_rate_by_card,
        standing.fraud_rate_by_state,
        standing.fraud_rate_by_hour,
        amounts.amount_stats_by_label,
        standing.monthly_fraud_trend,
        reporting.fraud_report_pack,
        # Ingestion
        csv_lines.load_transaction_csv,
        csv_lines.csv_reject_report,
        json_documents.flatten_label_json,
        json_documents.refresh_codes_from_json,
        values.clean_currency_columns,
        # Optimized fact table
        optimized.build_optimized_transactions,
        optimized.one_year_fraud_trend,
        optimized.category_state_lookup,
        optimized.scan_cost_comparison,
        reporting.build_labelled_mart,
        reporting.build_merchant_directory,
        # Corrections and late-arriving labels
        corrections.reconcile_delivery,
        corrections.upsert_transactions,
        verdicts.merge_label_updates,
        verdicts.label_history,
        verdicts.restated_monthly_trend,
        verdicts.fraud_trend_as_of,
        incremental.warehouse_incremental_refresh,
        # Data quality checks and audits
        validation.validate_fraud_rate,
        validation.publish_validated_years,
        copies.verify_optimized_copy,
        keys.label_coverage_by_month,
        keys.key_integrity_audit,
        keys.duplicate_key_audit,
        accounts.card_terms_audit,
        values.transaction_column_profile,
        values.spelling_variants_audit,
        timeliness.late_arrival_report,
        timeliness.daily_volume_gaps,
        timeliness.verdict_delay_report,
        # Additional analytics
        amounts.amount_percentiles_by_label,
        amounts.exact_amount_quartiles,
        amounts.fraud_rate_by_amount_decile,
        amounts.amount_rule_backtest,
        breakdowns.fraud_rate_cube,
        breakdowns.fraud_rate_by_error,
        breakdowns.fraud_rate_by_demographics,
        breakdowns.risky_attribute_combinations,
        significance.fraud_rate_significance,
        trends.daily_fraud_spikes,
        trends.transaction_mix_drift,
        trends.fraud_rate_change_attribution,
        merchants.riskiest_merchants_per_category,
        merchants.fraud_loss_concentration,
        merchants.heavy_hitter_merchants,
        merchants.approx_merchant_amount_limits,
        customers.client_profiles,
        customers.approx_active_cards,
        # Detection
        card_rules.double_charges,
        card_rules.refund_matching,
        card_rules.rapid_state_changes,
        card_rules.failed_attempt_runs,
        card_rules.dormant_card_reactivations,
        history.card_velocity,
        history.card_amount_outliers,
        history.merchant_prior_fraud_rate,
        review.fraud_review_queue,
        incidents.fraud_episodes,
        incidents.common_points_of_purchase,
        networks.fraud_rings,
        networks.fraud_risk_propagation,
        # Models
        supervised.fraud_classifier,
        supervised.fraud_score_reasons,
        supervised.fraud_score_calibration,
        supervised.estimate_unlabelled_fraud,
        unsupervised.transaction_anomaly_scores,
        unsupervised.client_segments,
        forecast.category_volume_forecast,
    )
}
