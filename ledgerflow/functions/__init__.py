"""Column expressions: strict JSON codec, text matching and money arithmetic."""

from ledgerflow.functions.codec import (
    RecordSpec,
    encode_json_object,
)
from ledgerflow.functions.money import average_order_value
from ledgerflow.functions.text import equals_ignore_case

__all__ = [
    "RecordSpec",
    "average_order_value",
    "encode_json_object",
    "equals_ignore_case",
]
