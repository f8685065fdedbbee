"""Food-basket workbooks: from cell grids to one value per year and city,
and the report tables built on that long table.

A basket grid holds a header row (row 0: a label cell, then city names) and
one row per month (a 'MM-YYYY' label, then the basket cost per city as text).
Per-file choices (the first dense row, the first non-null cell of a column)
are ``groupBy(file)`` aggregations with ``min_by``/``min(struct)``, which
combine map-side, so a file holding a large share of the rows never lands in
one task.  City labels by position come from a fixed 27-row table, which is
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiocusto.functions.numeric import round_half_even
from regiocusto.functions.periods import year_from_name
from regiocusto.functions.text import base_name, is_plain_number, strip_edges, to_number, unaccent

# Number of city columns after the label column that a dense row is judged on.
CITY_COLUMNS = 27
# A plausible basket value lies strictly between these bounds.
LOWER, UPPER = 0.0, 10000.0
# A dense row needs at least this many plausible values.
MIN_PLAUSIBLE = 10
# From this year on a file covers January to July only.
CUTOFF_YEAR = 2025


def run_stamp(run_time: dt.datetime | None = None) -> dt.datetime:
    return (run_time or dt.datetime.now()).replace(microsecond=0)


def with_year(grid: DataFrame) -> DataFrame:
    """Add ``ano`` from the file name; files whose name gives no year are skipped."""
    return grid.withColumn("ano", year_from_name(F.col("file"))).where(F.col("ano").isNotNull())


def plausible(x, lower: float = LOWER, upper: float = UPPER):
    """True for cell text that is a plain number strictly between ``lower`` and ``upper``."""
    v = to_number(x)
    return (v > lower) & (v < upper)



def dense_rows(grid: DataFrame, minplausible: int = MIN_PLAUSIBLE) -> DataFrame:
    """Per file, the lowest data row with at least ``minplausible`` plausible values.

    Returns ``file, ano, row_idx, plausible, cells``.  Files without one are absent.
    """
    rows = with_year(grid).where(F.col("row_idx") >= 1)
    counted = rows.withColumn(
        "plausible",
        F.size(F.filter(F.slice("cells", 2, CITY_COLUMNS), lambda x: plausible(x))).cast("int"))
    best = (counted.where(F.col("plausible") >= minplausible)
            .groupBy("file", "ano")
            .agg(F.min(F.struct("row_idx", "plausible", "cells")).alias("b")))
    return best.select("file", "ano", "b.row_idx", "b.plausible", "b.cells")


def find_dense_row(grid: DataFrame) -> DataFrame:
    return dense_rows(grid).select("file", "ano", F.col("row_idx").cast("int"), "plausible")


def label_columns_by_position(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Explode cells from column 1 on and label column i with the label table's city at position i.

    Columns without a label are dropped.  The label table is a fixed
    reference table (one row per position), so it is broadcast.
    """
    cells = rows.select("*", F.posexplode("cells").alias("pos", "cell")).drop("cells").where(F.col("pos") >= 1)
    lab = labels.select(F.col("position").alias("pos"), F.col("city").alias("cidade"))
    return cells.join(lab, "pos")


def file_headers(grid: DataFrame) -> DataFrame:
    """Row 0 of every file with its cells trimmed, blank ones null: ``file, header``."""
    cells = F.transform("cells", lambda x: F.nullif(strip_edges(x), F.lit("")))
    return grid.where(F.col("row_idx") == 0).groupBy("file").agg(F.min(cells).alias("header"))


def reference_labels(headers: DataFrame) -> DataFrame:
    """City labels by position from the fullest header: ``position, city``.

    The reference is the file whose row 0 names most columns after the first;
    of equals the one with the least path.
    """
    named = F.size(F.filter(F.slice("header", 2, 1 << 30), lambda x: x.isNotNull()))
    best = headers.where(F.size("header") > 0).agg(F.min(F.struct((-named).alias("n"), "file", "header")).alias("best"))
    return best.select(F.posexplode("best.header").alias("position", "city"))


def same_city(a, b):
    """Compares city names without regard to case, accents and white space."""
    a, b = (F.regexp_replace(unaccent(F.lower(strip_edges(c))), r"(?U)\s+", " ") for c in (a, b))
    return a == b


def label_audit(grid: DataFrame, labels: DataFrame) -> DataFrame:
    """Every value of the long table with the city it was credited to and the cities the headers name.

    ``cidade_tabela`` comes from the label table by position, ``cidade_arquivo``
    from the file's own header and ``cidade_referencia`` from the reference
    file's; ``divergente`` says that the first two differ and is null where the
    file names no city.
    """
    headers = file_headers(grid)
    cells = label_columns_by_position(dense_rows(grid).select("file", "cells"), labels).where(plausible(F.col("cell")))
    reference = reference_labels(headers).select(F.col("position").alias("pos"), F.col("city").alias("cidade_referencia"))
    named = cells.join(headers, "file", "left").withColumn("cidade_arquivo", F.get("header", F.col("pos"))).join(reference, "pos", "left")
    return named.select(F.col("file").alias("arquivo"), F.col("pos").cast("int").alias("coluna"),
                        round_half_even(to_number(F.col("cell"))).alias("valor"), F.col("cidade").alias("cidade_tabela"),
                        "cidade_arquivo", "cidade_referencia",
                        (~same_city(F.col("cidade_arquivo"), F.col("cidade"))).alias("divergente"))


def long_table(grid: DataFrame, labels: DataFrame, run_time: dt.datetime | None = None,
               rows: str = "dense", paths: bool = False) -> DataFrame:
    """One value per labelled city column of each file's dense row (``rows='all'``: of every data row).

    Values must be plain numbers strictly between 0 and 10000; they are
    rounded to 2 places.  ``linha_origem`` is the sheet row minus 1 (the
    header row is not counted), ``data_consolidacao`` the run time.
    ``arquivo_origem`` is the file's name without its folder; with ``paths``
    the column ``caminho`` has the whole path.
    """
    stamp = run_stamp(run_time).strftime("%Y-%m-%dT%H:%M:%S")
    if rows == "dense":
        picked = dense_rows(grid).select("file", "ano", "row_idx", "cells")
    elif rows == "all":
        picked = with_year(grid).where(F.col("row_idx") >= 1).select("file", "ano", "row_idx", "cells")
    else:
        raise ValueError(f"rows must be 'dense' or 'all', not {rows!r}")
    cells = label_columns_by_position(picked, labels).where(plausible(F.col("cell")))
    periodo = F.when(F.col("ano") < CUTOFF_YEAR, F.concat(F.lit("Jan-Dez "), F.col("ano").cast("string"))) \
        .otherwise(F.concat(F.lit("Jan-Jul "), F.col("ano").cast("string")))
    return cells.select(
        F.col("ano").cast("int"),
        "cidade",
        round_half_even(to_number(F.col("cell"))).alias("valor_cesta_basica"),
        periodo.alias("periodo"),
        base_name(F.col("file")).alias("arquivo_origem"),
        (F.col("row_idx") - 1).cast("int").alias("linha_origem"),
        F.lit(stamp).alias("data_consolidacao"),
        *[F.col("file").alias("caminho")] * paths,
    )


def _header_and_row(grid: DataFrame, row: int) -> DataFrame:
    """Per file: the header cells (row 0) and the cells of one data row."""
    two = with_year(grid).where(F.col("row_idx").isin(0, row))
    return (two.groupBy("file", "ano").agg(
        F.min_by("cells", F.when(F.col("row_idx") == 0, F.lit(0))).alias("header"),
        F.min_by("cells", F.when(F.col("row_idx") == row, F.lit(0))).alias("row"))
        .where(F.col("row").isNotNull()))


def _header_name(header, pos):
    name = F.get(header, pos)
    return F.when(name.isNull(), F.concat(F.lit("Unnamed: "), pos.cast("string"))).otherwise(strip_edges(name))


def unpivot_first_row(grid: DataFrame) -> DataFrame:
    """Sheet row 1 of each file, cities named by the file's own header."""
    hr = _header_and_row(grid, 1)
    cells = hr.select("file", "ano", "header", F.posexplode("row").alias("pos", "cell")).where(
        (F.col("pos") >= 1) & F.col("cell").isNotNull())
    name = _header_name(F.col("header"), F.col("pos"))
    cells = cells.withColumn("cidade", name).where(
        ~F.col("cidade").startswith("Unnamed") & (F.col("cidade") != "nan") & (F.length("cidade") >= 2))
    return cells.select(
        F.col("ano").cast("int"),
        F.lit(1).alias("mes_inicial"),
        F.when(F.col("ano") < CUTOFF_YEAR, F.lit(12)).otherwise(F.lit(7)).alias("mes_final"),
        F.col("ano").cast("string").alias("periodo"),
        "cidade",
        to_number(F.col("cell")).alias("valor_cesta_basica"),
        F.col("cell").alias("valor_original"),
        base_name(F.col("file")).alias("arquivo_origem"),
    )


def unpivot_first_non_null(grid: DataFrame) -> DataFrame:
    """The first non-null value of each named city column of each file."""
    g = with_year(grid)
    header = g.where(F.col("row_idx") == 0).select("file", F.col("cells").alias("header"))
    firsts = (g.where(F.col("row_idx") >= 1)
              .select("file", "ano", "row_idx", F.posexplode("cells").alias("pos", "cell"))
              .where((F.col("pos") >= 1) & F.col("cell").isNotNull())
              .groupBy("file", "ano", "pos").agg(F.min_by("cell", "row_idx").alias("valor_texto")))
    named = firsts.join(header, "file", "left").withColumn("cidade", _header_name(F.col("header"), F.col("pos")))
    named = named.where(~F.col("cidade").contains("Unnamed") & (F.length("cidade") >= 3))
    return named.select(
        F.col("ano").cast("int"), "cidade",
        to_number(F.col("valor_texto")).alias("valor_cesta_basica"),
        "valor_texto",
        base_name(F.col("file")).alias("arquivo"),
    )


def unpivot_positional(grid: DataFrame, labels: DataFrame) -> DataFrame:
    """Sheet row 1 of each file, cities named by position from the label table."""
    row1 = with_year(grid).where(F.col("row_idx") == 1).select("file", "ano", "cells")
    cells = label_columns_by_position(row1, labels).withColumn("v", to_number(F.col("cell"))).where(F.col("v") > 0)
    return cells.select(F.col("ano").cast("int"), "cidade", F.col("v").alias("valor_cesta_basica"),
                        base_name(F.col("file")).alias("arquivo_origem"))


def probe_cell_types(grid: DataFrame) -> DataFrame:
    """Class each column of each file by its first non-null data cell.

    'nulo' when the column has no non-null cell, else 'numerico' for a plain
    decimal and 'texto' otherwise; one row per file and class with the count.
    """
    width = grid.groupBy("file").agg(F.max(F.size("cells")).alias("n"))
    positions = width.select("file", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos")).where(
        F.col("n") > 0)
    firsts = (grid.where(F.col("row_idx") >= 1)
              .select("file", "row_idx", F.posexplode("cells").alias("pos", "cell"))
              .where(F.col("cell").isNotNull())
              .groupBy("file", "pos").agg(F.min_by("cell", "row_idx").alias("first")))
    classed = positions.join(firsts, ["file", "pos"], "left").withColumn(
        "classe",
        F.when(F.col("first").isNull(), F.lit("nulo"))
        .when(is_plain_number(F.col("first")), F.lit("numerico"))
        .otherwise(F.lit("texto")))
    return classed.groupBy("file", "classe").agg(F.count(F.lit(1)).alias("colunas"))


# ---- report tables over the long table ------------------------------------

def pivot_year_city(long: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Matrix of values with a row per year and source file, city columns sorted, gaps null.

    A city that one file repeats is an error, raised while the matrix is
    computed.  ``cities`` fixes the columns (the label table's cities); when
    omitted they are the distinct cities of the input, which is a bounded
    list because cities come from the label table.  Files of the same name in
    different folders are told apart by ``caminho``, if the input has it.
    """
    file = ["ano", "arquivo_origem", *[c for c in long.columns if c == "caminho"]]
    if cities is None:
        cities = [r[0] for r in long.select("cidade").distinct().collect()]
    cities = sorted(c for c in cities if c is not None)
    checked = long.groupBy(*file, "cidade").agg(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.concat(F.lit("repeated city in "), F.col("arquivo_origem"), F.lit(": "), F.col("cidade"))))
        .otherwise(F.first("valor_cesta_basica")).alias("v"))
    return checked.groupBy(*file).pivot("cidade", cities).agg(F.first("v")).orderBy(*file).drop("caminho")


def yearly_stats(long: DataFrame) -> DataFrame:
    """Per year: mean, min, max, sample deviation and row count, rounded half to even."""
    v = F.col("valor_cesta_basica")
    return long.groupBy("ano").agg(
        round_half_even(F.avg(v)).alias("Media"),
        round_half_even(F.min(v)).alias("Minimo"),
        round_half_even(F.max(v)).alias("Maximo"),
        round_half_even(F.stddev_samp(v)).alias("Desvio_Padrao"),
        F.count(F.lit(1)).alias("Cidades"))


def city_ranking(long: DataFrame) -> DataFrame:
    """Per city: historical mean, min, max and count, dearest first."""
    v = F.col("valor_cesta_basica")
    return (long.groupBy("cidade").agg(
        round_half_even(F.avg(v)).alias("Media_Historica"),
        round_half_even(F.min(v)).alias("Valor_Min"),
        round_half_even(F.max(v)).alias("Valor_Max"),
        F.count(F.lit(1)).alias("Anos_Dados"))
        .orderBy(F.desc("Media_Historica"), F.asc("cidade")))


def basket_summary(long: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """One-row summary of the long table."""
    stamp = run_stamp(run_time).strftime("%Y-%m-%d %H:%M:%S")
    v = F.col("valor_cesta_basica")
    return long.agg(
        F.count(F.lit(1)).alias("Total_Registros"),
        F.min("ano").alias("Periodo_Inicial"),
        F.max("ano").alias("Periodo_Final"),
        F.count_distinct("ano").alias("Total_Anos"),
        F.count_distinct("cidade").alias("Total_Cidades"),
        round_half_even(F.avg(v)).alias("Valor_Medio_Geral"),
        F.median(v).cast("double").alias("Valor_Mediano"),
        F.stddev_samp(v).alias("Desvio_Padrao"),
        F.min(v).alias("Valor_Minimo_Historico"),
        F.max(v).alias("Valor_Maximo_Historico"),
        F.lit(stamp).alias("Data_Consolidacao"))


def year_over_year(long: DataFrame) -> DataFrame:
    """Yearly mean and percent change from the previous calendar year.

    The window runs over the yearly aggregate (one row per year).
    """
    yearly = long.groupBy("ano").agg(F.avg("valor_cesta_basica").alias("media"))
    w = Window.orderBy("ano")
    prev = F.lag("media").over(w)
    prev_year = F.lag("ano").over(w)
    pct = F.when((prev_year == F.col("ano") - 1) & (prev != 0),
                 (F.col("media") - prev) / prev * 100)
    return yearly.withColumn("variacao_pct", pct)


def top_bottom_cities(long: DataFrame, n: int = 5) -> DataFrame:
    """The n dearest and n cheapest cities by unrounded mean value.

    Both rankings are windows over the per-city means (one row per city),
    computed in one pass; a city can appear in both groups.
    """
    means = long.groupBy("cidade").agg(F.avg("valor_cesta_basica").alias("media"))
    ranked = means.select(
        "cidade", "media",
        F.row_number().over(Window.orderBy(F.desc("media"), F.asc("cidade"))).alias("_top"),
        F.row_number().over(Window.orderBy(F.asc("media"), F.asc("cidade"))).alias("_low"))
    entries = F.array(
        F.when(F.col("_top") <= n, F.struct(F.lit("mais_caras").alias("grupo"), F.col("_top").alias("posicao"))),
        F.when(F.col("_low") <= n, F.struct(F.lit("mais_baratas").alias("grupo"), F.col("_low").alias("posicao"))))
    out = ranked.where((F.col("_top") <= n) | (F.col("_low") <= n)).select(
        "cidade", "media", F.explode(F.array_compact(entries)).alias("g"))
    return out.select("g.grupo", F.col("g.posicao").cast("int").alias("posicao"), "cidade", "media")


def distinct_values(long: DataFrame) -> DataFrame:
    """Sorted distinct cities and years, from one pass over the long table."""
    pairs = F.array(F.struct(F.lit("cidade").alias("campo"), F.col("cidade").alias("valor")),
                    F.struct(F.lit("ano").alias("campo"), F.col("ano").cast("string").alias("valor")))
    out = long.select(F.explode(pairs).alias("p")).select("p.campo", "p.valor").where(F.col("valor").isNotNull())
    return out.distinct().orderBy("campo", "valor")


def monthly_values(grid: DataFrame, labels: DataFrame) -> DataFrame:
    """Every month row of every basket workbook, one value per labelled city.

    The month comes from the row's own 'MM-YYYY' label in column 0; rows
    without such a label (header, blank, footer) are skipped.  Values must
    be plain numbers strictly between 0 and 10000, as in the long table.
    """
    rows = with_year(grid).where(F.col("row_idx") >= 1).withColumn("_label", strip_edges(F.get("cells", 0)))
    rows = rows.where(F.col("_label").rlike(r"^\d{2}-\d{4}$"))
    month = F.substring("_label", 1, 2).cast("int")
    year = F.substring("_label", 4, 4).cast("int")
    rows = rows.withColumn("mes", month).withColumn("ano_mes", year).where(F.col("mes").between(1, 12))
    cells = label_columns_by_position(rows.select("file", "row_idx", "ano_mes", "mes", "cells"), labels)
    cells = cells.where(plausible(F.col("cell")))
    return cells.select(
        F.col("ano_mes").alias("ano"), "mes", "cidade",
        round_half_even(to_number(F.col("cell"))).alias("valor_cesta_basica"),
        base_name(F.col("file")).alias("arquivo_origem"), (F.col("row_idx") - 1).cast("int").alias("linha_origem"))
