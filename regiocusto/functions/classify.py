"""Keyword and lookup classifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Survey product name -> fuel category (exact, accent- and case-sensitive).
PRODUCT_CATEGORIES = {
    "GASOLINA COMUM": "gasolina",
    "GASOLINA ADITIVADA": "gasolina_aditivada",
    "ETANOL": "etanol",
    "ETANOL HIDRATADO": "etanol",
    "ÓLEO DIESEL": "diesel",
    "DIESEL": "diesel",
    "ÓLEO DIESEL S10": "diesel_s10",
    "DIESEL S10": "diesel_s10",
    "GNV": "gnv",
    "GLP": "glp",
}

# Fuel family keywords, tried in this order on the lower-cased name.
FUEL_FAMILY_KEYWORDS = [
    ("gasolina", ["gasolin"]),
    ("etanol", ["etanol", "alcool", "álcool"]),
    ("diesel", ["diesel"]),
    ("gnv", ["gnv", "gás natural"]),
]

# Development-index bands: lower bound and label, tried from the top.
INDEX_BANDS = [(0.8, "Muito Alto"), (0.7, "Alto"), (0.6, "Médio")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_category(c, mapping: dict | None = None) -> Column:
    """Exact lookup of a product name; a miss is the lower-cased name with
    each space replaced by '_' (no trimming); null stays null."""
    c = _col(c)
    mapping = PRODUCT_CATEGORIES if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), F.regexp_replace(F.lower(c), " ", "_"))


def fuel_family(c) -> Column:
    """First keyword hit on the lower-cased name, else 'outro'; null stays null."""
    low = F.lower(_col(c))
    expr = None
    for family, words in FUEL_FAMILY_KEYWORDS:
        cond = None
        for w in words:
            hit = low.contains(w)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return F.when(low.isNotNull(), expr.otherwise(F.lit("outro")))


def file_kind(name) -> Column:
    """Kind of a landed file by its lower-cased base name."""
    low = F.lower(F.substring_index(_col(name), "/", -1))
    return (F.when(low.contains("resumo"), F.lit("resumo"))
            .when(low.contains("revenda"), F.lit("revenda"))
            .when(low.contains("cesta"), F.lit("cesta"))
            .otherwise(F.lit("desconhecido")))


def link_kind(href, text) -> Column:
    """Kind of a survey link from its href and its text."""
    h = F.lower(_col(href))
    t = F.lower(_col(text))
    return (F.when(h.contains("resumo") | t.contains("médios semanais"), F.lit("resumo"))
            .when(h.contains("revendas") | t.contains("posto revendedor"), F.lit("revendas")))


def index_band(c) -> Column:
    """Development-index band; null stays null."""
    c = _col(c)
    expr = None
    for bound, label in INDEX_BANDS:
        expr = F.when(c >= bound, F.lit(label)) if expr is None else expr.when(c >= bound, F.lit(label))
    return F.when(c.isNotNull(), expr.otherwise(F.lit("Baixo")))
