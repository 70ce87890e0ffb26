"""Registry of all jobs by name, with their reference SQL where available."""

from __future__ import annotations

from importlib import resources

from tablearn.cli import Job
from tablearn.jobs.courses.campaigns import course_campaign_audiences
from tablearn.jobs.courses.model import (
    course_model_factors,
    course_model_tuning,
    course_ranking_quality,
)
from tablearn.jobs.courses.recommendations import (
    cold_start_fallback_recs,
    course_pair_scores,
    course_recs_coverage,
    course_recs_for_requested_users,
    course_recs_unwatched,
    course_recs_with_history,
)
from tablearn.jobs.courses.recommender import course_recommender
from tablearn.jobs.courses.retention import retention_recommendations
from tablearn.jobs.courses.watch_table import (
    course_audience_estimates,
    course_rating_matrix,
    course_watch_pivot,
    related_courses,
    viewer_taste_segments,
)
from tablearn.jobs.deliveries.inspection import (
    csv_bad_line_quarantine,
    csv_schema_inference,
    delivery_acceptance_report,
)
from tablearn.jobs.deliveries.loading import chapter_view_files_load, house_sales_merge
from tablearn.jobs.gym.cluster_sweep import gym_best_segments, gym_cluster_sweep
from tablearn.jobs.gym.delivery_screening import gym_delivery_screening
from tablearn.jobs.gym.reps_regression import gym_reps_coefficients, gym_reps_regression
from tablearn.jobs.gym.standing_segments import gym_centres_refinement
from tablearn.jobs.houses.diagnostics import (
    house_feature_contributions,
    house_learning_curve,
    house_price_intervals,
)
from tablearn.jobs.houses.feature_selection import house_feature_selection
from tablearn.jobs.houses.field_study import house_field_study
from tablearn.jobs.houses.preparation import (
    house_feature_vectors,
    house_keyed_split,
    house_training_table,
)
from tablearn.jobs.houses.price_studies import (
    house_cross_validation,
    house_error_by_zipcode,
    house_models_per_zipcode,
    house_price_model_report,
    unpriced_house_valuation,
)
from tablearn.jobs.houses.profile import (
    house_pairwise_correlations,
    house_price_quantiles,
)
from tablearn.jobs.houses.raw_row_model import house_price_raw_row_model
from tablearn.jobs.houses.tuned_regression import house_price_tuned_regression
from tablearn.jobs.inputs.checks import (
    category_index_labels,
    column_cardinality_estimates,
    model_input_validation,
)
from tablearn.jobs.subscribers.history_forecast import views_forecast_from_history
from tablearn.jobs.subscribers.inactivity_classifier import (
    subscriber_inactivity_classifier,
)
from tablearn.jobs.subscribers.inactivity_studies import (
    at_risk_subscribers,
    inactivity_baseline_rates,
    inactivity_calibration,
    inactivity_coefficients,
    inactivity_gains,
    inactivity_grid_scores,
    inactivity_score_reasons,
)
from tablearn.jobs.subscribers.model_promotion import inactivity_model_promotion
from tablearn.jobs.subscribers.preparation import (
    active_subscriber_table,
    subscriber_category_encoding,
    subscriber_column_summary,
    subscriber_encoded_correlations,
    subscriber_feature_drift,
)
from tablearn.jobs.subscribers.views_regression import next_month_views_regression
from tablearn.jobs.subscribers.views_studies import (
    views_baseline_metrics,
    views_grid_scores,
    views_monthly_backtest,
    views_penalty_path,
    watching_subscriber_forecasts,
)
from tablearn.jobs.trials.countries import (
    rare_country_grouping,
    trial_country_grouping,
    trial_country_index_lookup,
)
from tablearn.jobs.trials.repeated_holdouts import trial_repeated_holdouts
from tablearn.jobs.trials.thresholds import (
    trial_best_splits,
    trial_split_candidates,
    trial_watch_time_roc,
)
from tablearn.jobs.trials.tree_and_forest import trial_conversion_tree_and_forest
from tablearn.jobs.trials.tree_studies import (
    trial_errors_by_country,
    trial_feature_importance,
    trial_forest_rules,
    trial_tree_depth_tuning,
    trial_tree_rules,
)
from tablearn.jobs.vectors.clusters import (
    labelled_cluster_quality,
    nearest_centre_assignment,
)
from tablearn.streaming.course_model import stream_course_model_refresh
from tablearn.streaming.courses import (
    stream_course_ratings_upsert,
    stream_weekly_course_activity,
)
from tablearn.streaming.gym import stream_gym_clusters
from tablearn.streaming.houses import stream_house_profile
from tablearn.streaming.subscribers import (
    stream_active_subscribers,
    stream_inactivity_confusion,
    stream_inactivity_scoring,
    stream_views_regression,
)
from tablearn.streaming.trials import (
    stream_trial_conversion_scoring,
    stream_trial_files_ingest,
)

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        course_model_factors,
        course_model_tuning,
        course_ranking_quality,
        course_pair_scores,
        course_recs_for_requested_users,
        course_recs_with_history,
        course_recs_unwatched,
        course_recs_coverage,
        cold_start_fallback_recs,
        course_recommender,
        course_campaign_audiences,
        retention_recommendations,
        course_watch_pivot,
        course_rating_matrix,
        course_audience_estimates,
        related_courses,
        viewer_taste_segments,
        csv_schema_inference,
        csv_bad_line_quarantine,
        delivery_acceptance_report,
        chapter_view_files_load,
        house_sales_merge,
        gym_cluster_sweep,
        gym_best_segments,
        gym_reps_regression,
        gym_reps_coefficients,
        gym_centres_refinement,
        gym_delivery_screening,
        house_field_study,
        house_training_table,
        house_keyed_split,
        house_feature_vectors,
        house_price_model_report,
        house_error_by_zipcode,
        house_cross_validation,
        house_models_per_zipcode,
        unpriced_house_valuation,
        house_feature_contributions,
        house_learning_curve,
        house_price_intervals,
        house_feature_selection,
        house_pairwise_correlations,
        house_price_quantiles,
        house_price_raw_row_model,
        house_price_tuned_regression,
        model_input_validation,
        column_cardinality_estimates,
        category_index_labels,
        subscriber_inactivity_classifier,
        inactivity_baseline_rates,
        inactivity_coefficients,
        inactivity_grid_scores,
        inactivity_calibration,
        inactivity_gains,
        at_risk_subscribers,
        inactivity_score_reasons,
        inactivity_model_promotion,
        active_subscriber_table,
        subscriber_column_summary,
        subscriber_category_encoding,
        subscriber_encoded_correlations,
        subscriber_feature_drift,
        next_month_views_regression,
        views_baseline_metrics,
        views_penalty_path,
        views_grid_scores,
        watching_subscriber_forecasts,
        views_monthly_backtest,
        views_forecast_from_history,
        trial_country_grouping,
        trial_country_index_lookup,
        rare_country_grouping,
        trial_watch_time_roc,
        trial_best_splits,
        trial_split_candidates,
        trial_conversion_tree_and_forest,
        trial_tree_rules,
        trial_forest_rules,
        trial_feature_importance,
        trial_tree_depth_tuning,
        trial_errors_by_country,
        trial_repeated_holdouts,
        labelled_cluster_quality,
        nearest_centre_assignment,
        stream_course_model_refresh,
        stream_course_ratings_upsert,
        stream_weekly_course_activity,
        stream_gym_clusters,
        stream_house_profile,
        stream_active_subscribers,
        stream_views_regression,
        stream_inactivity_scoring,
        stream_inactivity_confusion,
        stream_trial_files_ingest,
        stream_trial_conversion_scoring,
    )
}


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, if any. It expects the input tables as views."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
