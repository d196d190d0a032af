"""Column expressions (JVM-side) shared by the operators."""

from tideline.functions.text import (
    double_text,
    is_decimal_text,
    is_signed_int_text,
    is_signed_long_text,
    jvm_trim,
    split_words,
    utf16_length,
)
from tideline.functions.time import (
    lenient_epoch_millis,
    millis_to_timestamp,
    register_epoch_function,
)

__all__ = [
    "double_text",
    "is_decimal_text",
    "is_signed_int_text",
    "is_signed_long_text",
    "jvm_trim",
    "lenient_epoch_millis",
    "millis_to_timestamp",
    "register_epoch_function",
    "split_words",
    "utf16_length",
]
