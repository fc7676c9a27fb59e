"""botsieve: click-stream bot detection on Apache Spark.

Every job is a DataFrame plan built from Spark's own operators, so the same
expressions serve bounded tables and Structured Streaming queries, and
Catalyst decides partitioning, pruning and aggregation strategy.
"""

from botsieve.config import Thresholds, DEFAULT_THRESHOLDS
from botsieve.operators.profile import profile_addresses, VERDICT_COLUMNS
from botsieve.operators.rules import apply_rules, only_bots
from botsieve.plans.detection import detect_bots, profile_ips

__all__ = [
    "Thresholds",
    "DEFAULT_THRESHOLDS",
    "profile_addresses",
    "apply_rules",
    "only_bots",
    "detect_bots",
    "profile_ips",
    "VERDICT_COLUMNS",
]
