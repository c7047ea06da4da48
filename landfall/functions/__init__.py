"""Column-level functions (JVM-side expressions, no Python UDFs)."""

from landfall.functions.id_lists import parse_id_list, valid_ids
from landfall.functions.messages import decoded_columns, encode_action, is_tombstone
from landfall.functions.numbers import coerce_int, truncate_number
from landfall.functions.text_fields import field_count, log_text_columns, non_empty_line
from landfall.functions.times import (
    event_time,
    parse_epoch_millis,
    partition_dt,
    partition_hr,
)

__all__ = [
    "coerce_int",
    "decoded_columns",
    "encode_action",
    "event_time",
    "field_count",
    "is_tombstone",
    "log_text_columns",
    "non_empty_line",
    "parse_epoch_millis",
    "parse_id_list",
    "partition_dt",
    "partition_hr",
    "truncate_number",
    "valid_ids",
]
