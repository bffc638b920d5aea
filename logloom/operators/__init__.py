"""Operators that take and return a DataFrame, so they can be chained with ``DataFrame.transform``.

Arguments are named for the table they expect: ``lines`` has raw text in ``value``, ``parsed`` has the
seven fields before cleaning, and ``log`` is the clean request table.
"""

from logloom.operators.audits import (
    blank_counts,
    log_shapes,
    missing_value_audit,
    null_and_blank_counts,
    null_counts,
    pattern_coverage,
    rows_with_nulls,
    stage_counts,
    table_shape,
)
from logloom.operators.caching import cache_sizing
from logloom.operators.calendar import with_day, with_hour
from logloom.operators.cleaning import (
    clean_access_log,
    drop_missing_status,
    fill_missing_size,
    lines_that_mention,
    repair_lines,
)
from logloom.operators.errors import (
    broken_endpoints,
    endpoint_error_rates,
    non_200_requests,
    not_found_by_day,
    not_found_by_hour,
    not_found_requests,
    not_found_spikes,
    not_found_total,
    server_error_incidents,
    top_error_endpoints,
    top_not_found_endpoints,
    top_not_found_hosts,
)
from logloom.operators.graphs import connected_components, pagerank, shortest_paths
from logloom.operators.hosts import (
    daily_unique_hosts,
    distinct_host_days,
    host_at_rank,
    host_peak_rate,
    host_profiles,
    network_traffic,
    new_and_returning_hosts,
    rolling_unique_hosts,
    top_hosts,
    weekly_host_retention,
)
from logloom.operators.inspection import (
    blank_host_breakdown,
    inspect_rejects,
    line_defects,
    lines_missing_size,
    lines_missing_status,
    null_lines,
    repeated_lines,
    sample_lines_by_status,
)
from logloom.operators.integrity import IntegrityError, fingerprint, verify_cleaning
from logloom.operators.journeys import pages_viewed_together, visit_funnel
from logloom.operators.navigation import (
    not_found_sources,
    page_click_depth,
    page_graph,
    page_importance,
    page_moves,
    page_transitions,
    page_views,
)
from logloom.operators.overview import standard_reports
from logloom.operators.parsing import (
    derive_column,
    parse_access_log,
    parse_log_time,
    with_both_clocks,
)
from logloom.operators.percentiles import exact_percentiles
from logloom.operators.ranking import (
    count_by,
    first_rows,
    most_frequent,
    numbered,
    preview,
    stack_reports,
)
from logloom.operators.redirects import not_found_suggestions
from logloom.operators.referrers import referrer_agent_report
from logloom.operators.scans import not_found_host_groups
from logloom.operators.sessions import (
    host_sessions,
    landing_endpoints,
    peak_concurrent_sessions,
)
from logloom.operators.sizes import (
    content_size_percentiles,
    content_size_stats,
    describe_content_size,
    missing_size_by_status,
)
from logloom.operators.sketches import (
    approx_endpoint_audience,
    approx_heavy_hitters,
    approx_size_percentiles,
    approx_unique_hosts,
    daily_host_sketches,
)
from logloom.operators.timeliness import feed_lateness, logging_gaps
from logloom.operators.traffic import (
    daily_top_endpoints,
    daily_traffic_summary,
    directory_traffic,
    distinct_status_count,
    earliest_requests,
    monthly_endpoint_change,
    status_frequency,
    status_overview,
    top_endpoints,
    weekday_hour_status,
    with_log_count,
)

__all__ = [
    "IntegrityError",
    "approx_endpoint_audience",
    "approx_heavy_hitters",
    "approx_size_percentiles",
    "approx_unique_hosts",
    "blank_counts",
    "blank_host_breakdown",
    "broken_endpoints",
    "cache_sizing",
    "clean_access_log",
    "connected_components",
    "content_size_percentiles",
    "content_size_stats",
    "count_by",
    "daily_host_sketches",
    "daily_top_endpoints",
    "daily_traffic_summary",
    "daily_unique_hosts",
    "derive_column",
    "describe_content_size",
    "directory_traffic",
    "distinct_host_days",
    "distinct_status_count",
    "drop_missing_status",
    "earliest_requests",
    "endpoint_error_rates",
    "exact_percentiles",
    "feed_lateness",
    "fill_missing_size",
    "fingerprint",
    "first_rows",
    "host_at_rank",
    "host_peak_rate",
    "host_profiles",
    "host_sessions",
    "inspect_rejects",
    "landing_endpoints",
    "line_defects",
    "lines_missing_size",
    "lines_missing_status",
    "lines_that_mention",
    "log_shapes",
    "logging_gaps",
    "missing_size_by_status",
    "missing_value_audit",
    "monthly_endpoint_change",
    "most_frequent",
    "network_traffic",
    "new_and_returning_hosts",
    "non_200_requests",
    "not_found_by_day",
    "not_found_by_hour",
    "not_found_host_groups",
    "not_found_requests",
    "not_found_sources",
    "not_found_spikes",
    "not_found_suggestions",
    "not_found_total",
    "null_and_blank_counts",
    "null_counts",
    "null_lines",
    "numbered",
    "page_click_depth",
    "page_graph",
    "page_importance",
    "page_moves",
    "page_transitions",
    "page_views",
    "pagerank",
    "pages_viewed_together",
    "parse_access_log",
    "parse_log_time",
    "pattern_coverage",
    "peak_concurrent_sessions",
    "preview",
    "referrer_agent_report",
    "repair_lines",
    "repeated_lines",
    "rolling_unique_hosts",
    "rows_with_nulls",
    "sample_lines_by_status",
    "server_error_incidents",
    "shortest_paths",
    "stack_reports",
    "stage_counts",
    "standard_reports",
    "status_frequency",
    "status_overview",
    "table_shape",
    "top_endpoints",
    "top_error_endpoints",
    "top_hosts",
    "top_not_found_endpoints",
    "top_not_found_hosts",
    "verify_cleaning",
    "visit_funnel",
    "weekday_hour_status",
    "weekly_host_retention",
    "with_both_clocks",
    "with_day",
    "with_hour",
    "with_log_count",
]
