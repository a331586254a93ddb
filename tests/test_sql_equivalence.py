"""Each job equals its DuckDB statement on the odd tables and on a mid-size folder."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root
from visitlens import runs
from visitlens.operators import (
    audits,
    baselines,
    datasets,
    enrich,
    interactions,
    profiles,
    scaling,
    text,
)

CASES = {
    "full_variant_users": (runs.full_variant_users, datasets.FULL_VARIANT_USERS_SQL),
    "short_variant_users": (runs.short_variant_users, datasets.SHORT_VARIANT_USERS_SQL),
    "gender_training_rows_full": (runs.gender_training_rows_full,
                                  datasets.GENDER_TRAINING_ROWS_FULL_SQL),
    "gender_training_rows_short": (runs.gender_training_rows_short,
                                   datasets.GENDER_TRAINING_ROWS_SHORT_SQL),
    "age_training_rows_full": (runs.age_training_rows_full, datasets.AGE_TRAINING_ROWS_FULL_SQL),
    "age_training_rows_short": (runs.age_training_rows_short,
                                datasets.AGE_TRAINING_ROWS_SHORT_SQL),
    "scoring_rows_full": (runs.scoring_rows_full, datasets.SCORING_ROWS_FULL_SQL),
    "scoring_rows_short": (runs.scoring_rows_short, datasets.SCORING_ROWS_SHORT_SQL),
    "standardized_request_features": (runs.standardized_request_features,
                                      scaling.STANDARDIZED_REQUEST_FEATURES_SQL),
    "host_token_counts": (runs.host_token_counts, text.HOST_TOKEN_COUNTS_SQL),
    "top_host_tokens": (runs.top_host_tokens, text.TOP_HOST_TOKENS_SQL),
    "user_host_documents": (runs.user_host_documents, text.USER_HOST_DOCUMENTS_SQL),
    "tfidf_vocabulary": (runs.tfidf_vocabulary, text.TFIDF_VOCABULARY_SQL),
    "url_tfidf_features": (runs.url_tfidf_features, text.URL_TFIDF_FEATURES_SQL),
    "host_dictionary": (runs.host_dictionary, interactions.HOST_DICTIONARY_SQL),
    "user_host_ratings": (runs.user_host_ratings, interactions.USER_HOST_RATINGS_SQL),
    "ratings_summary": (runs.ratings_summary, interactions.RATINGS_SUMMARY_SQL),
    "tld_list_clean": (runs.tld_list_clean, profiles.TLD_LIST_CLEAN_SQL),
    "tld_row_counts": (runs.tld_row_counts, profiles.TLD_ROW_COUNTS_SQL),
    "tld_profile": (runs.tld_profile, profiles.TLD_PROFILE_SQL),
    "request_count_stats": (runs.request_count_stats, profiles.REQUEST_COUNT_STATS_SQL),
    "part_of_day_shares": (runs.part_of_day_shares, profiles.PART_OF_DAY_SHARES_SQL),
    "weekday_shares": (runs.weekday_shares, profiles.WEEKDAY_SHARES_SQL),
    "os_flags": (runs.os_flags, profiles.OS_FLAGS_SQL),
    "mean_device_price": (runs.mean_device_price, profiles.MEAN_DEVICE_PRICE_SQL),
    "device_type_flags": (runs.device_type_flags, profiles.DEVICE_TYPE_FLAGS_SQL),
    "manufacturer_flags": (runs.manufacturer_flags, profiles.MANUFACTURER_FLAGS_SQL),
    "region_flags": (runs.region_flags, profiles.REGION_FLAGS_SQL),
    "user_demography": (runs.user_demography, enrich.USER_DEMOGRAPHY_SQL),
    "lookups_validation": (runs.lookups_validation, enrich.LOOKUPS_VALIDATION_SQL),
    "unknown_city_report": (runs.unknown_city_report, enrich.UNKNOWN_CITY_REPORT_SQL),
    "label_audit": (runs.label_audit, audits.LABEL_AUDIT_SQL),
    "duplicate_visit_rows": (runs.duplicate_visit_rows, audits.DUPLICATE_VISIT_ROWS_SQL),
    "late_visit_arrivals": (runs.late_visit_arrivals, audits.LATE_VISIT_ARRIVALS_SQL),
    "host_format_audit": (runs.host_format_audit, audits.HOST_FORMAT_AUDIT_SQL),
    "daily_activity_profile": (runs.daily_activity_profile, audits.DAILY_ACTIVITY_PROFILE_SQL),
    "host_first_seen": (runs.host_first_seen, audits.HOST_FIRST_SEEN_SQL),
    "region_label_profile": (runs.region_label_profile, audits.REGION_LABEL_PROFILE_SQL),
    "device_price_by_maker": (runs.device_price_by_maker, audits.DEVICE_PRICE_BY_MAKER_SQL),
    "prediction_coverage_report": (runs.prediction_coverage_report,
                                   audits.PREDICTION_COVERAGE_REPORT_SQL),
    "feature_gender_gini": (runs.feature_gender_gini, baselines.FEATURE_GENDER_GINI_SQL),
    "region_mode_age_f1": (runs.region_mode_age_f1, baselines.REGION_MODE_AGE_F1_SQL),
    "age_prior_log_loss": (runs.age_prior_log_loss, baselines.AGE_PRIOR_LOG_LOSS_SQL),
    "baseline_competition_score": (runs.baseline_competition_score,
                                   baselines.BASELINE_COMPETITION_SCORE_SQL),
}

FOLDERS = ("odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), sql, path)
