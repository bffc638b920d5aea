"""Models trained on the cleaned log data. Fitting runs eagerly when the functions are called."""

from logloom.models.anomalies import unusual_host_days
from logloom.models.clusters import host_behaviour_clusters
from logloom.models.forecast import forecast_hourly_traffic
from logloom.models.robots import classify_robots, score_robots
from logloom.models.templates import endpoint_templates, with_template

__all__ = [
    "classify_robots",
    "endpoint_templates",
    "forecast_hourly_traffic",
    "host_behaviour_clusters",
    "score_robots",
    "unusual_host_days",
    "with_template",
]
