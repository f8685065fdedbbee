"""Text parsing and cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare
# fraction.  No exponent, no thousands separator, no inf or nan.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Accented letters of Portuguese text and their unaccented forms, used to turn
# header names into column names.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c) -> Column:
    """True when the text reads as a plain decimal with '.' as point."""
    return _col(c).rlike(PLAIN_NUMBER)


def to_number(c) -> Column:
    """Text to double when it is a plain decimal, else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_decimal_comma(c) -> Column:
    """Text with ',' as decimal point to double; anything else is null."""
    return to_number(F.translate(_col(c), ",", "."))


def parse_price(c) -> Column:
    """Survey price text to double.

    Every 'R', '$' and Unicode whitespace character is removed, the comma
    becomes a dot, and the rest must be a plain decimal.  '1.234,56' is null.
    """
    stripped = F.regexp_replace(_col(c), r"(?U)[\sR$]", "")
    return to_number(F.translate(stripped, ",", "."))


def strip_edges(c) -> Column:
    """Remove Unicode whitespace from both ends (trim keeps tabs and newlines)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def clean_header(c) -> Column:
    """Clean a header cell.

    Whitespace runs become one space, then every character other than an
    ASCII letter or digit is stripped from both ends ('ÓLEO' loses 'Ó').
    A null cell cleans to ''.
    """
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^[^A-Za-z0-9]+|[^A-Za-z0-9]+$", "")


def unaccent(c) -> Column:
    return F.translate(_col(c), ACCENTED, UNACCENTED)


def normalise_name(c) -> Column:
    """Cleaned header to column name: lower-cased, unaccented, spaces as '_'."""
    return F.regexp_replace(unaccent(F.lower(_col(c))), " ", "_")


def base_name(c) -> Column:
    """Last '/'-separated part of a path."""
    return F.substring_index(_col(c), "/", -1)


def title_case(c) -> Column:
    """Capital after every non-letter, other letters lower: "olho d'água" -> "Olho D'Água".

    Spark's ``initcap`` capitalises only after spaces, so the text is split
    before every letter that follows a non-letter, and each part's first
    character is upper-cased.
    """
    lowered = F.lower(_col(c))
    parts = F.split(lowered, r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def parse_price_thousands(c) -> Column:
    """Like ``parse_price`` but reading '.' as a thousands separator when a comma follows:
    '1.234,56' -> 1234.56, while '5.49' stays 5.49."""
    stripped = F.regexp_replace(_col(c), r"(?U)[\sR$]", "")
    no_thousands = F.when(stripped.rlike(r"^[+-]?\d{1,3}(\.\d{3})+,\d*$"), F.regexp_replace(stripped, r"\.", "")) \
        .otherwise(stripped)
    return to_number(F.translate(no_thousands, ",", "."))


def clean_header_keep_accents(c) -> Column:
    """Like ``clean_header`` but keeps accented letters at the edges ('ÓLEO' stays 'ÓLEO')."""
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def parse_rank(c) -> Column:
    """First run of digits as an integer ('7 º' -> 7); null when there is none."""
    digits = F.regexp_extract(_col(c), r"(?U)\d+", 0)
    return F.when(digits != "", digits.try_cast("int"))


def split_name_state(c) -> Column:
    """'Name (UF)' -> struct(nome, uf): the first two-capital code, and the name with every code removed."""
    c = _col(c)
    uf = F.nullif(F.regexp_extract(c, r"\(([A-Z]{2})\)", 1), F.lit(""))
    name = strip_edges(F.regexp_replace(c, r"\([A-Z]{2}\)", ""))
    return F.struct(name.alias("nome"), uf.alias("uf"))
