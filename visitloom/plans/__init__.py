"""Job entry points. Each is called as ``job(spark, data_dir, **options)`` and returns a DataFrame.

Jobs that save tables or models accept a ``workspace``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from visitloom.plans.campaigns.performance import approx_campaign_users, campaign_daily
from visitloom.plans.campaigns.scoring import (
    campaign_features,
    campaign_scenario_scores,
    campaign_scoring_job,
    stored_campaign_model_job,
)
from visitloom.plans.cleaning.exports import feature_export_job, session_cleaning_job
from visitloom.plans.cleaning.flattening import (
    flatten_discovered_fields_job,
    flatten_session_json,
    hit_level_table,
    hit_table_from_json,
    visitor_hit_features,
)
from visitloom.plans.cleaning.inspection import (
    correlated_feature_pairs,
    discover_json_fields,
    session_key_audit,
    session_profile,
)
from visitloom.plans.cleaning.values import (
    category_code_book,
    clean_new_sessions,
    daily_cleaning_job,
    impute_session_values,
    scale_within_day,
)
from visitloom.plans.customers.given_centres import (
    assign_customer_segments,
    centroid_silhouette,
    refine_segment_centres,
    segment_quality,
)
from visitloom.plans.customers.segments import (
    customer_principal_components,
    customer_segmentation_job,
    pca_segmentation_job,
    segmentation_features,
    stored_segment_model_job,
)
from visitloom.plans.customers.value import (
    approx_customer_percentiles,
    customer_transaction_table,
    customer_value_centroids,
    customer_value_features,
    high_value_customer_job,
    high_value_customers,
)
from visitloom.plans.products.recommendations import (
    product_recommendation_job,
    stored_recommender_job,
    user_item_interactions,
    visitor_item_pair_scores,
)
from visitloom.plans.purchases.inputs import (
    assemble_model_inputs,
    hash_session_categories,
    purchase_class_weights,
    purchase_dataset,
    session_holdout_split,
)
from visitloom.plans.purchases.prediction import (
    balanced_neural_purchase_scores,
    purchase_prediction_job,
    sales_count_prediction_job,
    stored_purchase_models_job,
)
from visitloom.plans.reporting.engagement import (
    content_engagement,
    cross_device_usage,
    engagement_by_loyalty,
    engagement_depth,
    event_engagement,
    time_to_purchase,
    user_flow,
)
from visitloom.plans.reporting.overview import (
    sales_breakdown_job,
    sales_table,
    traffic_day_report_job,
)
from visitloom.plans.revenue.forecasts import (
    country_revenue_arima_fit,
    country_revenue_forecast,
    daily_revenue,
    revenue_forecast_backtest,
    revenue_forecast_job,
)
from visitloom.plans.revenue.log_models import (
    revenue_boosting_early_stop,
    revenue_elastic_net_grid,
    revenue_feature_elimination,
    revenue_leaf_limited_boosting,
    revenue_model_frame,
    revenue_voting_ensemble,
)
from visitloom.plans.revenue.regression import (
    revenue_dataset,
    revenue_linear_weights,
    revenue_regression_job,
    stored_revenue_models_job,
)
from visitloom.plans.revenue.tuning import ensemble_revenue_job, tuned_revenue_job
from visitloom.plans.score_logs.quality import (
    actual_vs_predicted_grid,
    classifier_comparison,
    classifier_confusion_cells,
    classifier_roc_points,
    recommender_ranking_metrics,
    regressor_comparison,
    top_items_per_visitor,
)
from visitloom.plans.staging.extracts import sampled_extract_job, weekly_extract_job
from visitloom.plans.staging.flat_tables import (
    combine_drifting_chunks,
    compact_session_columns,
)
from visitloom.plans.staging.store import store_sessions_by_day
from visitloom.plans.streams.updates import (
    stream_churn_upsert,
    stream_daily_traffic,
    stream_export_ingest,
    stream_interaction_upsert,
    stream_purchase_scoring,
)

__all__ = [
    "actual_vs_predicted_grid",
    "approx_campaign_users",
    "approx_customer_percentiles",
    "assemble_model_inputs",
    "assign_customer_segments",
    "balanced_neural_purchase_scores",
    "campaign_daily",
    "campaign_features",
    "campaign_scenario_scores",
    "campaign_scoring_job",
    "category_code_book",
    "centroid_silhouette",
    "classifier_comparison",
    "classifier_confusion_cells",
    "classifier_roc_points",
    "clean_new_sessions",
    "combine_drifting_chunks",
    "compact_session_columns",
    "content_engagement",
    "correlated_feature_pairs",
    "country_revenue_arima_fit",
    "country_revenue_forecast",
    "cross_device_usage",
    "customer_principal_components",
    "customer_segmentation_job",
    "customer_transaction_table",
    "customer_value_centroids",
    "customer_value_features",
    "daily_cleaning_job",
    "daily_revenue",
    "discover_json_fields",
    "engagement_by_loyalty",
    "engagement_depth",
    "ensemble_revenue_job",
    "event_engagement",
    "feature_export_job",
    "flatten_discovered_fields_job",
    "flatten_session_json",
    "hash_session_categories",
    "high_value_customer_job",
    "high_value_customers",
    "hit_level_table",
    "hit_table_from_json",
    "impute_session_values",
    "pca_segmentation_job",
    "product_recommendation_job",
    "purchase_class_weights",
    "purchase_dataset",
    "purchase_prediction_job",
    "recommender_ranking_metrics",
    "refine_segment_centres",
    "regressor_comparison",
    "revenue_boosting_early_stop",
    "revenue_dataset",
    "revenue_elastic_net_grid",
    "revenue_feature_elimination",
    "revenue_forecast_backtest",
    "revenue_forecast_job",
    "revenue_leaf_limited_boosting",
    "revenue_linear_weights",
    "revenue_model_frame",
    "revenue_regression_job",
    "revenue_voting_ensemble",
    "sales_breakdown_job",
    "sales_count_prediction_job",
    "sales_table",
    "sampled_extract_job",
    "scale_within_day",
    "segment_quality",
    "segmentation_features",
    "session_cleaning_job",
    "session_holdout_split",
    "session_key_audit",
    "session_profile",
    "store_sessions_by_day",
    "stored_campaign_model_job",
    "stored_purchase_models_job",
    "stored_recommender_job",
    "stored_revenue_models_job",
    "stored_segment_model_job",
    "stream_churn_upsert",
    "stream_daily_traffic",
    "stream_export_ingest",
    "stream_interaction_upsert",
    "stream_purchase_scoring",
    "time_to_purchase",
    "top_items_per_visitor",
    "traffic_day_report_job",
    "tuned_revenue_job",
    "user_flow",
    "user_item_interactions",
    "visitor_hit_features",
    "visitor_item_pair_scores",
    "weekly_extract_job",
]
