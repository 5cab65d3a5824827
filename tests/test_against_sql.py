"""Each job against the SQL statement beside it, run by DuckDB on the same tables.

Both the regular tables and the ``odd`` copy (nulls, repeated rows and
repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from table_checks import DATA_DIR, assert_same_rows, duck, rows_of_spark, rows_of_sql
from hitpath.plans import behaviour, clustering, logs, paths, reports, shipping, vectors, vocabulary

CASES = {
    "dedupe_access_lines": (logs.dedupe_access_lines, logs.DEDUPE_ACCESS_LINES_SQL),
    "parse_access_log": (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    "unparsed_lines": (logs.unparsed_lines, logs.UNPARSED_LINES_SQL),
    "ip_url_pairs": (logs.ip_url_pairs, logs.IP_URL_PAIRS_SQL),
    "parse_log_time": (logs.parse_log_time, logs.PARSE_LOG_TIME_SQL),
    "parse_log_time_compat": (logs.parse_log_time_compat, logs.PARSE_LOG_TIME_COMPAT_SQL),
    "filter_bots": (logs.filter_bots, logs.FILTER_BOTS_SQL),
    "filter_static_assets": (logs.filter_static_assets, logs.FILTER_STATIC_ASSETS_SQL),
    "filter_wanted_words": (logs.filter_wanted_words, logs.FILTER_WANTED_WORDS_SQL),
    "filter_unwanted_words": (logs.filter_unwanted_words, logs.FILTER_UNWANTED_WORDS_SQL),
    "filter_raw_log": (logs.filter_raw_log, logs.FILTER_RAW_LOG_SQL),
    "filter_log_without_assets": (logs.filter_log_without_assets, logs.FILTER_LOG_WITHOUT_ASSETS_SQL),
    "url_count_report": (reports.url_count_report, reports.URL_COUNT_REPORT_SQL),
    "url_extensions": (reports.url_extensions, reports.URL_EXTENSIONS_SQL),
    "extension_count_report": (reports.extension_count_report, reports.EXTENSION_COUNT_REPORT_SQL),
    "unique_ips_report": (reports.unique_ips_report, reports.UNIQUE_IPS_REPORT_SQL),
    "unique_urls_report": (reports.unique_urls_report, reports.UNIQUE_URLS_REPORT_SQL),
    "urls_by_ip_report": (reports.urls_by_ip_report, reports.URLS_BY_IP_REPORT_SQL),
    "log_totals": (reports.log_totals, reports.LOG_TOTALS_SQL),
    "hourly_traffic": (reports.hourly_traffic, reports.HOURLY_TRAFFIC_SQL),
    "status_by_template": (vocabulary.status_by_template, vocabulary.STATUS_BY_TEMPLATE_SQL),
    "url_templates": (vocabulary.url_templates, vocabulary.URL_TEMPLATES_SQL),
    "build_url_vocabulary": (vocabulary.build_url_vocabulary, vocabulary.BUILD_URL_VOCABULARY_SQL),
    "load_known_templates": (vocabulary.load_known_templates, vocabulary.LOAD_KNOWN_TEMPLATES_SQL),
    "encode_known_templates": (vocabulary.encode_known_templates, vocabulary.ENCODE_KNOWN_TEMPLATES_SQL),
    "encode_known_templates_compat": (
        vocabulary.encode_known_templates_compat, vocabulary.ENCODE_KNOWN_TEMPLATES_COMPAT_SQL),
    "extend_vocabulary": (vocabulary.extend_vocabulary, vocabulary.EXTEND_VOCABULARY_SQL),
    "template_hit_counts": (vocabulary.template_hit_counts, vocabulary.TEMPLATE_HIT_COUNTS_SQL),
    "client_template_counts": (vocabulary.client_template_counts, vocabulary.CLIENT_TEMPLATE_COUNTS_SQL),
    "project_hits": (behaviour.project_hits, behaviour.PROJECT_HITS_SQL),
    "project_hits_compat": (behaviour.project_hits_compat, behaviour.PROJECT_HITS_COMPAT_SQL),
    "sessionize": (behaviour.sessionize, behaviour.SESSIONIZE_SQL),
    "sessionize_compat": (behaviour.sessionize_compat, behaviour.SESSIONIZE_COMPAT_SQL),
    "client_session_stats": (behaviour.client_session_stats, behaviour.CLIENT_SESSION_STATS_SQL),
    "client_session_stats_compat": (
        behaviour.client_session_stats_compat, behaviour.CLIENT_SESSION_STATS_COMPAT_SQL),
    "client_features": (behaviour.client_features, behaviour.CLIENT_FEATURES_SQL),
    "vectorize_clients": (behaviour.vectorize_clients, behaviour.VECTORIZE_CLIENTS_SQL),
    "vectorize_with_known_templates": (
        behaviour.vectorize_with_known_templates, behaviour.VECTORIZE_WITH_KNOWN_TEMPLATES_SQL),
    "normalized_client_features": (
        behaviour.normalized_client_features, behaviour.NORMALIZED_CLIENT_FEATURES_SQL),
    "load_feature_lines": (vectors.load_feature_lines, vectors.LOAD_FEATURE_LINES_SQL),
    "rejected_feature_lines": (vectors.rejected_feature_lines, vectors.REJECTED_FEATURE_LINES_SQL),
    "feature_stats": (vectors.feature_stats, vectors.FEATURE_STATS_SQL),
    "normalize_vectors": (vectors.normalize_vectors, vectors.NORMALIZE_VECTORS_SQL),
    "feature_histogram": (vectors.feature_histogram, vectors.FEATURE_HISTOGRAM_SQL),
    "index_clients": (vectors.index_clients, vectors.INDEX_CLIENTS_SQL),
    "kmeans_assign": (clustering.kmeans_assign, clustering.KMEANS_ASSIGN_SQL),
    "cluster_members": (clustering.cluster_members, clustering.CLUSTER_MEMBERS_SQL),
    "template_transitions": (paths.template_transitions, paths.TEMPLATE_TRANSITIONS_SQL),
    "crawler_traffic_report": (shipping.crawler_traffic_report, shipping.CRAWLER_TRAFFIC_REPORT_SQL),
    "late_lines_report": (shipping.late_lines_report, shipping.LATE_LINES_REPORT_SQL),
    "log_file_completeness": (shipping.log_file_completeness, shipping.LOG_FILE_COMPLETENESS_SQL),
    "cluster_profiles": (clustering.cluster_profiles, clustering.CLUSTER_PROFILES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    fn, sql = CASES[name]
    tables_dir = f"{DATA_DIR}/{scale}"
    got = rows_of_spark(fn(spark, tables_dir))
    want = rows_of_sql(duck(tables_dir), sql)
    assert_same_rows(got, want)
