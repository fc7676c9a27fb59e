"""Adapter from a generic click-stream table to interactions.

The table has (event_id, ts, user_id, event_type, value, props): ``ts`` is a
UTC wall clock without zone, the category is the integer under key ``k`` of
the JSON object in ``props``, and the address is derived from the user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.functions.addresses import id_to_ip
from botsieve.functions.payloads import with_json_fields, with_json_object
from botsieve.functions.timeconv import utc_from_wall_clock


def events_as_interactions(events: DataFrame, ip_prefix: str = "172.10") -> DataFrame:
    """Every event row becomes one interaction; repeated event ids count again."""
    ts = F.col("ts")
    event_time = utc_from_wall_clock(ts) if dict(events.dtypes)["ts"] == "timestamp_ntz" else ts
    df = with_json_object(events.select("ts", "user_id", "event_type", "props"), F.col("props"), "_props")
    df = with_json_fields(df, "_props", {"category_id": ("k", "bigint")})
    return df.select(
        event_time.alias("event_time"),
        F.col("category_id"),
        id_to_ip(F.col("user_id"), ip_prefix).alias("ip"),
        F.col("event_type").alias("interaction_type"),
    )
