"""Column-level helpers built only from ``pyspark.sql.functions`` (JVM side, codegen friendly)."""

from wardline.functions.scalars import (
    clip,
    decimal_lit,
    decimal_of_text,
    int_of_decimal,
    field_trim,
    first_sentence,
    is_blank,
    is_decimal_text,
    leading_int_is_one,
    morning_run_after,
    nan_to_null,
    parse_date_text,
    parse_double_text,
    parse_int_text,
    round_half_even,
    strip_ws,
    utc_date,
)

__all__ = [
    "clip",
    "decimal_lit",
    "decimal_of_text",
    "int_of_decimal",
    "field_trim",
    "first_sentence",
    "is_blank",
    "is_decimal_text",
    "leading_int_is_one",
    "morning_run_after",
    "nan_to_null",
    "parse_date_text",
    "parse_double_text",
    "parse_int_text",
    "round_half_even",
    "strip_ws",
    "utc_date",
]
