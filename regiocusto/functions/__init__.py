"""Column expressions: parsing, cleaning, classification and rounding.

Every function here takes and returns ``Column`` objects built from Spark's
built-in functions, so they run inside whole-stage code generation.
"""

from regiocusto.functions.classify import (
    PRODUCT_CATEGORIES, file_kind, fuel_family, index_band, link_kind, product_category,
)
from regiocusto.functions.numeric import kb, round_half_even
from regiocusto.functions.periods import (
    basket_file_name, period_from_name, with_excel_suffix, year_from_name,
)
from regiocusto.functions.text import (
    base_name, clean_header, clean_header_keep_accents, is_plain_number, normalise_name, parse_decimal_comma,
    parse_price, parse_price_thousands, parse_rank, split_name_state, strip_edges, title_case, to_number, unaccent,
)

__all__ = [
    "PRODUCT_CATEGORIES", "file_kind", "fuel_family", "index_band", "link_kind", "product_category",
    "kb", "round_half_even",
    "basket_file_name", "period_from_name", "with_excel_suffix", "year_from_name",
    "base_name", "clean_header", "clean_header_keep_accents", "is_plain_number", "normalise_name",
    "parse_decimal_comma", "parse_price", "parse_price_thousands", "parse_rank", "split_name_state",
    "strip_edges", "title_case", "to_number", "unaccent",
]
