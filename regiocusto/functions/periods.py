"""Period parsing from file names and period codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PAIR = r"(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_from_name(name) -> Column:
    """First 'YYYY-MM-DD_YYYY-MM-DD' of a name as a struct.

    Fields: data_inicio, data_fim (dates), ano, mes (of the start),
    semana_ano (ISO week of the start, paired with the calendar year),
    periodo_string 'start a end'.  The struct is null when the name holds no
    valid pair.
    """
    name = _col(name)
    start = F.try_to_date(F.nullif(F.regexp_extract(name, DATE_PAIR, 1), F.lit("")), "yyyy-MM-dd")
    end = F.try_to_date(F.nullif(F.regexp_extract(name, DATE_PAIR, 2), F.lit("")), "yyyy-MM-dd")
    return F.when(
        start.isNotNull() & end.isNotNull(),
        F.struct(
            start.alias("data_inicio"),
            end.alias("data_fim"),
            F.year(start).alias("ano"),
            F.month(start).alias("mes"),
            F.weekofyear(start).alias("semana_ano"),
            F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit(" a "), F.date_format(end, "yyyy-MM-dd")).alias("periodo_string"),
        ),
    )



def year_from_name(name) -> Column:
    """Fourth '_'-separated part of the base name without extension, as int."""
    stem = F.regexp_replace(F.substring_index(_col(name), "/", -1), r"\.[^.]*$", "")
    part = F.split_part(stem, F.lit("_"), F.lit(4))
    return F.when(part.rlike(r"^[+-]?\d+$"), part.try_cast("int"))



def basket_file_name(year, first, last, ext: str = "xls"):
    """Canonical basket workbook name: 'cesta_basica_dieese_{year}_{MMYYYY}_{MMYYYY}.{ext}'."""
    def _c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.concat(F.lit("cesta_basica_dieese_"), _c(year).cast("string"), F.lit("_"), _c(first), F.lit("_"),
                    _c(last), F.lit(f".{ext}"))


def with_excel_suffix(name):
    """Append '.xlsx' when a name has no Excel suffix."""
    n = F.col(name) if isinstance(name, str) else name
    return F.when(F.lower(n).rlike(r"\.xlsx?$"), n).otherwise(F.concat(n, F.lit(".xlsx")))
