"""Column-level expressions shared by every job; all run inside the JVM."""

from ledgerscore.functions.numeric import finite_or_zero
from ledgerscore.functions.payload import (
    amount_from_text,
    parse_payload,
    payload_has_amount,
    payload_is_object,
    payload_token,
)
from ledgerscore.functions.time import event_date, event_time

__all__ = [
    "amount_from_text",
    "event_date",
    "event_time",
    "finite_or_zero",
    "parse_payload",
    "payload_has_amount",
    "payload_is_object",
    "payload_token",
]
