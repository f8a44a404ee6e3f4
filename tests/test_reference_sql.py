"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from jobsift.plans import digest, landing, matching, postings, refresh, resumes, search, statistics, text, vectors

CASES = {
    "drop_incomplete_postings": (postings.drop_incomplete_postings, postings.INCOMPLETE_POSTINGS_DROPPED_SQL),
    "standardize_posting_fields": (postings.standardize_posting_fields, postings.STANDARD_FIELDS_SQL),
    "compose_location": (postings.compose_location, postings.LOCATION_TEXT_SQL),
    "compose_salary": (postings.compose_salary, postings.SALARY_TEXT_SQL),
    "parse_salary_bounds": (postings.parse_salary_bounds, postings.SALARY_BOUNDS_SQL),
    "parse_location_parts": (postings.parse_location_parts, postings.LOCATION_PARTS_SQL),
    "quarantine_invalid_postings": (postings.quarantine_invalid_postings, postings.QUARANTINE_REASONS_SQL),
    "clean_postings": (postings.clean_postings, postings.CLEAN_POSTINGS_SQL),
    "jobs_per_title": (statistics.jobs_per_title, statistics.JOBS_PER_TITLE_SQL),
    "mean_salary_per_title": (statistics.mean_salary_per_title, statistics.MEAN_SALARY_PER_TITLE_SQL),
    "distinct_cities_states": (statistics.distinct_cities_states, statistics.POSITIONAL_CITIES_STATES_SQL),
    "raw_distinct_cities_states": (statistics.raw_distinct_cities_states, statistics.RAW_CITIES_STATES_SQL),
    "total_jobs": (statistics.total_jobs, statistics.TOTAL_JOBS_PER_DATE_SQL),
    "salary_by_title_and_period": (statistics.salary_by_title_and_period, statistics.SALARY_BY_TITLE_AND_PERIOD_SQL),
    "salary_by_state": (statistics.salary_by_state, statistics.YEARLY_SALARY_BY_STATE_SQL),
    "top_employers_by_title": (statistics.top_employers_by_title, statistics.TOP_EMPLOYERS_SQL),
    "late_arrivals_report": (statistics.late_arrivals_report, statistics.LATE_ARRIVALS_SQL),
    "posting_age_at_fetch": (statistics.posting_age_at_fetch, statistics.POSTING_AGE_BUCKETS_SQL),
    "daily_posting_volume": (statistics.daily_posting_volume, statistics.DAILY_VOLUME_SQL),
    "repeated_rows_report": (statistics.repeated_rows_report, statistics.REPEATED_ROWS_SQL),
    "search_title_overlap": (statistics.search_title_overlap, statistics.TITLE_OVERLAP_SQL),
    "skill_demand_by_title": (statistics.skill_demand_by_title, statistics.SKILL_DEMAND_SQL),
    "title_supply_demand": (statistics.title_supply_demand, statistics.SUPPLY_DEMAND_SQL),
    "summary_statistics": (statistics.summary_statistics, statistics.SUMMARY_STATISTICS_SQL),
    "landing_paths": (landing.landing_paths, landing.LANDING_KEYS_SQL),
    "fetch_and_land_postings": (landing.fetch_and_land_postings, landing.LANDED_POSTINGS_SQL),
    "api_field_changes": (landing.api_field_changes, landing.FIELD_CHANGES_SQL),
    "normalize_descriptions": (text.normalize_descriptions, text.NORMALIZED_DESCRIPTIONS_SQL),
    "tokenize_descriptions": (text.tokenize_descriptions, text.DESCRIPTION_TOKENS_SQL),
    "remove_stop_words": (text.remove_stop_words, text.STOP_WORD_FREE_TOKENS_SQL),
    "lemmatize_tokens": (text.lemmatize_tokens, text.LEMMATIZED_TOKENS_SQL),
    "clean_descriptions": (text.clean_descriptions, text.CLEAN_DESCRIPTIONS_SQL),
    "description_vocabulary": (text.description_vocabulary, text.DESCRIPTION_VOCABULARY_SQL),
    "title_term_frequencies": (text.title_term_frequencies, text.TITLE_TERMS_SQL),
    "resume_text_from_ocr": (resumes.resume_text_from_ocr, resumes.FIRST_OCR_PAGE_SQL),
    "load_resumes": (resumes.load_resumes, resumes.MATCHING_RESUMES_SQL),
    "clean_resume_text": (resumes.clean_resume_text, resumes.CLEAN_RESUME_TEXT_SQL),
    "parse_ocr_uris": (resumes.parse_ocr_uris, resumes.OCR_URI_PARTS_SQL),
    "validate_vectors": (vectors.validate_vectors, vectors.VECTOR_STATUS_SQL),
    "hashed_text_vectors": (vectors.hashed_text_vectors, vectors.HASHED_TEXT_VECTORS_SQL),
    "top_k_per_resume": (search.top_k_per_resume, search.TOP_K_PER_RESUME_SQL),
    "match_details": (search.match_details, search.MATCH_DETAILS_SQL),
    "filter_candidates": (search.filter_candidates, search.CANDIDATE_PAIRS_SQL),
    "top_k_for_resume": (search.top_k_for_resume, search.SINGLE_QUERY_TOP_K_SQL),
    "high_similarity_pairs": (search.high_similarity_pairs, search.HIGH_SIMILARITY_PAIRS_SQL),
    "unmatched_resumes": (search.unmatched_resumes, search.UNMATCHED_RESUMES_SQL),
    "build_match_prompts": (search.build_match_prompts, search.MATCH_PROMPTS_SQL),
    "explain_matches": (search.explain_matches, search.MATCH_EXPLANATIONS_SQL),
    "recommend_jobs": (search.recommend_jobs, search.RECOMMENDATIONS_SQL),
    "match_report": (search.match_report, search.MATCH_REPORT_SQL),
    "snapshot_round_trip": (refresh.snapshot_round_trip, refresh.LATEST_TWO_DATES_CLEAN_SQL),
    "merge_posting_catalog": (refresh.merge_posting_catalog, refresh.POSTING_CATALOG_SQL),
    "daily_refresh": (refresh.daily_refresh, refresh.REFRESH_MANIFEST_SQL),
    "remote_share_by_title": (statistics.remote_share_by_title, statistics.REMOTE_SHARE_SQL),
    "salary_by_employment_type": (statistics.salary_by_employment_type, statistics.SALARY_BY_EMPLOYMENT_TYPE_SQL),
    "publisher_overlap": (statistics.publisher_overlap, statistics.PUBLISHER_OVERLAP_SQL),
    "skill_salary_premium": (statistics.skill_salary_premium, statistics.SKILL_SALARY_PREMIUM_SQL),
    "posting_lifetime": (statistics.posting_lifetime, statistics.POSTING_LIFETIME_SQL),
    "posting_history": (statistics.posting_history, statistics.POSTING_HISTORY_SQL),
    "recommend_from_text": (search.recommend_from_text, search.TEXT_RECOMMENDATIONS_SQL),
    "daily_job_digest": (digest.daily_job_digest, digest.DIGESTS_SQL),
    "recommend_within_wishes": (search.recommend_within_wishes, search.WISHED_TOP_K_SQL),
    "salary_fit": (search.salary_fit, search.SALARY_FIT_SQL),
    "compare_encoders": (matching.compare_encoders, matching.ENCODER_RATINGS_SQL),
    "resume_skill_gaps": (search.resume_skill_gaps, search.RESUME_SKILL_GAPS_SQL),
}


FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert got == want, diff(got, want)
