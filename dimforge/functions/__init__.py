"""Column-level helpers built only from Spark's built-in expressions."""

from dimforge.functions.timeparse import event_date, parse_event_time, within
from dimforge.functions.channels import DEFAULT_CHANNEL_RULES, referrer_channel
from dimforge.functions.bits import activity_bitmap, any_bits, bitmap_mask
from dimforge.functions.hashing import hash_bucket, stable_id64
from dimforge.functions.jsonprops import json_object

__all__ = [
    "DEFAULT_CHANNEL_RULES",
    "activity_bitmap",
    "any_bits",
    "bitmap_mask",
    "event_date",
    "hash_bucket",
    "json_object",
    "parse_event_time",
    "referrer_channel",
    "stable_id64",
    "within",
]
