"""Column expressions shared by the jobs. Every helper takes and returns a
Column built from Spark's own functions, so it runs inside whole-stage
code generation and Catalyst can push and prune around it."""

from padron.functions.text import strip, blank_to_null, is_blank, fill, cut, has_value
from padron.functions.taxid import rut_file, rut_lookup, rut_from_parts, rut_check_digit
from padron.functions.names import name_key, name_keywords
from padron.functions.similarity import name_similarity, round_half_up
from padron.functions.dates import parse_activity_date, parse_order_timestamp, parse_iso_timestamp

__all__ = [
    "strip", "blank_to_null", "is_blank", "fill", "cut", "has_value",
    "rut_file", "rut_lookup", "rut_from_parts", "rut_check_digit",
    "name_key", "name_keywords", "name_similarity", "round_half_up",
    "parse_activity_date", "parse_order_timestamp", "parse_iso_timestamp",
    
]
