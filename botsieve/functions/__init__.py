"""Column functions: pure ``Column -> Column`` expressions evaluated in the JVM."""

from botsieve.functions.timeconv import (
    epoch_millis_to_time,
    epoch_seconds_to_time,
    utc_wall_clock,
    utc_text,
    parse_utc_text,
    utc_from_wall_clock,
)
from botsieve.functions.ratio import floored_ratio
from botsieve.functions.addresses import id_to_ip
from botsieve.functions.payloads import (
    payload_text,
    normalized_json_text,
    json_object,
    with_json_object,
    with_json_fields,
    has_key,
    strip_trailing_comma,
    encode_logger_line,
    encode_consumer_payload,
)

__all__ = [
    "epoch_millis_to_time",
    "epoch_seconds_to_time",
    "utc_wall_clock",
    "utc_text",
    "parse_utc_text",
    "utc_from_wall_clock",
    "floored_ratio",
    "id_to_ip",
    "payload_text",
    "normalized_json_text",
    "json_object",
    "with_json_object",
    "with_json_fields",
    "has_key",
    "strip_trailing_comma",
    "encode_logger_line",
    "encode_consumer_payload",
]
