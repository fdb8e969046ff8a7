"""Column expressions used by the load: text cleaning, measures, date keys and marks."""

from starload.functions.marks import mark_floor, mark_text, mark_text_value, typed_mark
from starload.functions.measures import (
    date_key,
    default_payment,
    sales_measures,
)
from starload.functions.text import (
    clean_product_name,
    extract_brand,
    remove_parentheticals,
    remove_tabs,
    strip_whitespace,
)

__all__ = [
    "clean_product_name",
    "date_key",
    "default_payment",
    "extract_brand",
    "mark_floor",
    "mark_text",
    "mark_text_value",
    "remove_parentheticals",
    "remove_tabs",
    "sales_measures",
    "strip_whitespace",
    "typed_mark",
]
