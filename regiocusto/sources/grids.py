"""Workbook cell grids: header promotion and typed survey tables.

A cell grid has one row per sheet row: ``file, sheet, row_idx, cells``.
Each file names its columns in a header row found by content, and files
differ in column order and in which columns they carry.  Header positions
are resolved per file with one aggregation (partial aggregation keeps a file
that holds a large share of the rows from landing in one task), and the
small per-file header table is joined back to the data rows.  It is worked out
first, so that its size is known before the rows are joined: they stay where
they are unless the files are too many for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiocusto.functions.periods import period_from_name
from regiocusto.functions.text import base_name, clean_header, normalise_name, strip_edges
from regiocusto.session import materialize

# Header markers: a header row has a cell equal (after lower-casing only) to one of these.
SUMMARY_MARKERS = ("região", "estado", "uf")
STATION_MARKERS = ("região", "estado", "uf", "município", "revenda", "posto")

# Typed columns of the weekly city-summary survey, in output order.
SUMMARY_COLUMNS = (
    "data_inicial", "data_final", "regiao", "estado", "municipio", "produto",
    "numero_de_postos_pesquisados", "unidade_de_medida", "preco_medio_revenda",
    "desvio_padrao_revenda", "preco_minimo_revenda", "preco_maximo_revenda",
    "coef_de_variacao_revenda",
)

# Typed columns of the weekly per-station survey, in output order.
STATION_COLUMNS = (
    "cnpj", "razao", "fantasia", "endereco", "numero", "complemento", "bairro", "cep",
    "municipio", "estado", "bandeira", "produto", "unidade_de_medida", "preco_de_revenda",
    "data_da_coleta",
)

PROVENANCE_COLUMNS = (
    "data_inicio", "data_fim", "ano", "mes", "semana_ano", "periodo_string", "tipo_dados",
    "arquivo_origem",
)

SURVEY_KINDS = {
    "resumo": (SUMMARY_MARKERS, SUMMARY_COLUMNS),
    "revendas": (STATION_MARKERS, STATION_COLUMNS),
}


def files_of_kind(grid: DataFrame, kind: str) -> DataFrame:
    """Rows of files whose base name contains ``kind``."""
    return grid.where(base_name(F.col("file")).contains(kind))


def has_marker(cells: Column, markers) -> Column:
    return F.exists(cells, lambda x: F.lower(x).isin(list(markers)))


def drop_empty_rows(grid: DataFrame) -> DataFrame:
    """Drop grid rows whose cells are all null."""
    return grid.where(F.exists("cells", lambda x: x.isNotNull()))



def survey_kind(file: Column) -> Column:
    """'resumo' or 'revendas' by the base name, else null."""
    name = base_name(file)
    return F.when(name.contains("resumo"), F.lit("resumo")).when(name.contains("revendas"), F.lit("revendas"))


def _header_per_file(grid: DataFrame, marked: Column, keys=("file",)) -> DataFrame:
    """Aggregate the lowest marked row (else row 0) of each file.

    Only candidate rows (marked, or row 0) enter the aggregation, and the
    aggregation combines map-side, so no file's rows travel to one task.
    """
    candidates = grid.select(*keys, "row_idx", "cells", marked.alias("m")).where(
        F.col("m") | (F.col("row_idx") == 0))
    marker_key = F.when(F.col("m"), F.col("row_idx"))
    row0_key = F.when(F.col("row_idx") == 0, F.lit(0))
    per_file = candidates.groupBy(*keys).agg(
        F.min(marker_key).alias("marker_idx"),
        F.min_by("cells", marker_key).alias("marker_cells"),
        F.min_by("cells", row0_key).alias("row0_cells"),
    )
    return per_file.select(
        *keys,
        F.coalesce("marker_idx", F.lit(0)).alias("header_row_idx"),
        F.col("marker_idx").isNotNull().alias("marcador"),
        F.when(F.col("marker_idx").isNotNull(), F.col("marker_cells"))
        .otherwise(F.col("row0_cells")).alias("header"),
    )


def header_rows(grid: DataFrame, markers) -> DataFrame:
    """Per file: the header row.

    The header is the lowest row having a cell equal, after lower-casing only,
    to a marker (``marcador`` true); with none, row 0 (``marcador`` false).
    Returns ``file, header_row_idx, marcador, header``.
    """
    return _header_per_file(grid, has_marker(F.col("cells"), markers))


def survey_headers(grid: DataFrame) -> DataFrame:
    """Header row of every survey file in one pass: ``file, tipo, header_row_idx, marcador, header``.

    A file is a summary file when its base name holds 'resumo', else a
    station file when it holds 'revendas'; each kind has its own markers.
    """
    typed = grid.withColumn("tipo", survey_kind(F.col("file"))).where(F.col("tipo").isNotNull())
    marked = F.when(F.col("tipo") == "resumo", has_marker(F.col("cells"), SUMMARY_MARKERS)).otherwise(
        has_marker(F.col("cells"), STATION_MARKERS))
    return _header_per_file(typed, marked, keys=("file", "tipo"))


def workbook_headers(grid: DataFrame) -> DataFrame:
    """Header row of every workbook: ``file, header_row_idx, marcador, header``.

    Survey files are searched for the markers of their kind; any other file
    has its header in row 0.
    """
    kind = survey_kind(F.col("file"))
    marked = F.when(kind == "resumo", has_marker(F.col("cells"), SUMMARY_MARKERS)).when(
        kind == "revendas", has_marker(F.col("cells"), STATION_MARKERS)).otherwise(False)
    return _header_per_file(grid, marked)


def promoted_headers(grid: DataFrame) -> DataFrame:
    """Header row of every survey file: ``file, tipo, header_row_idx, marcador, colunas``."""
    return survey_headers(grid).select(
        "file", "tipo", F.col("header_row_idx").cast("int"), "marcador",
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("colunas"))


def header_names(grid: DataFrame) -> DataFrame:
    """One row per header cell of every survey file: ``file, posicao, original, limpo``."""
    h = survey_headers(grid).select("file", F.posexplode("header").alias("posicao", "original"))
    return h.select("file", F.col("posicao").cast("int"), "original",
                    clean_header(F.col("original")).alias("limpo"))


# Files whose column positions one broadcast may hold: some 50 MB.
BROADCAST_FILES = 200_000


def with_positions(data: DataFrame, positions: DataFrame, most: int = BROADCAST_FILES) -> DataFrame:
    """The rows below each file's header, with the positions of its columns.

    Every task gets the positions of up to ``most`` files, so the rows are not
    shuffled and a file that holds much of the grid is read by many tasks.
    """
    positions = materialize(positions)
    placed = data.join(F.broadcast(positions) if positions.count() <= most else positions, "file")
    return placed.where(F.col("row_idx") > F.col("header_row_idx"))


def survey_table(grid: DataFrame, kind: str, carry: tuple = ()) -> DataFrame:
    """Typed survey table of one kind ('resumo' or 'revendas').

    One output row per data row: rows after the header row that are not all
    null, cells placed under the column their cleaned header names.  Listed
    columns a file lacks are null; other columns are dropped.  Files without a
    date pair in the base name are skipped.  Provenance columns come from the
    file name.  ``carry`` names extra grid columns passed through to the output.
    """
    markers, columns = SURVEY_KINDS[kind]
    rows = files_of_kind(grid, kind)
    names = F.transform("header", lambda x: normalise_name(clean_header(x)))
    headers = (header_rows(rows, markers)
               .withColumn("p", period_from_name(base_name(F.col("file"))))
               .where(F.col("p").isNotNull())
               .select("file", "header_row_idx", names.alias("names"), "p"))
    positions = headers.select(
        "file", "header_row_idx", "p",
        *[(F.array_position("names", c).cast("int") - 1).alias(f"pos_{c}") for c in columns])
    data = drop_empty_rows(rows.select("file", "row_idx", "cells", *carry))
    joined = with_positions(data, positions)
    return joined.select(
        *[F.get("cells", F.col(f"pos_{c}")).alias(c) for c in columns],
        F.col("p.data_inicio").alias("data_inicio"),
        F.col("p.data_fim").alias("data_fim"),
        F.col("p.ano").alias("ano"),
        F.col("p.mes").alias("mes"),
        F.col("p.semana_ano").alias("semana_ano"),
        F.col("p.periodo_string").alias("periodo_string"),
        F.lit(kind).alias("tipo_dados"),
        base_name(F.col("file")).alias("arquivo_origem"),
        *carry,
    )


def skipped_survey_files(grid: DataFrame, kind: str) -> DataFrame:
    """Files of a kind that the survey table skips because the name has no period."""
    return (files_of_kind(grid, kind).select("file").distinct()
            .where(period_from_name(base_name(F.col("file"))).isNull())
            .select("file", base_name(F.col("file")).alias("arquivo"),
                    F.lit("sem periodo no nome").alias("motivo")))


def summary_survey(grid: DataFrame) -> DataFrame:
    return survey_table(grid, "resumo")


def station_survey(grid: DataFrame) -> DataFrame:
    return survey_table(grid, "revendas")


# Keywords that tag a cleaned, lower-cased column name (accent-sensitive).
ROLE_KEYWORDS = {
    "geografica": ("estado", "uf", "município", "regiao", "cidade"),
    "preco": ("preço", "preco", "valor", "media"),
    "combustivel": ("gasolina", "etanol", "diesel", "gnv"),
}

# Keywords of a plain reader's structure report.
STRUCTURE_GEO = ("estado", "uf", "município", "regiao")
STRUCTURE_PRICE = ("preço", "preco", "valor")


def _contains_any(c: Column, words) -> Column:
    out = None
    for w in words:
        hit = c.contains(w)
        out = hit if out is None else (out | hit)
    return out


def column_roles(grid: DataFrame) -> DataFrame:
    """Each distinct non-empty cleaned header name with its roles and the number of files using it."""
    names = header_names(grid).where(F.col("limpo") != "")
    per = names.groupBy(F.col("limpo").alias("nome")).agg(F.count_distinct("file").alias("arquivos"))
    low = F.lower(F.col("nome"))
    return per.select("nome", *[_contains_any(low, words).alias(role) for role, words in ROLE_KEYWORDS.items()],
                      "arquivos")


def file_structure(grid: DataFrame, first_rows: int = 3) -> DataFrame:
    """Per file as a plain reader sees it with row 0 as header.

    Shape, column names (null or missing header cells named 'Unnamed: j'),
    nulls per column among the data rows, the first data rows and the
    geographic and price columns.  Per-position counts come from one
    ``posexplode`` aggregation; the first rows from a per-file
    ``row_number`` limit, which Spark applies before the shuffle.
    """
    shape = grid.groupBy("file").agg(
        F.max(F.size("cells")).cast("int").alias("colunas"),
        F.count_if(F.col("row_idx") > 0).alias("linhas"),
        F.min_by("cells", F.when(F.col("row_idx") == 0, F.lit(0))).alias("header"))
    filled = (grid.where(F.col("row_idx") > 0).select("file", F.posexplode("cells").alias("pos", "c"))
              .where(F.col("c").isNotNull()).groupBy("file", "pos").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("pos", "n"))).alias("filled")))
    w = Window.partitionBy("file").orderBy("row_idx")
    firsts = (grid.where(F.col("row_idx") > 0).withColumn("_k", F.row_number().over(w))
              .where(F.col("_k") <= first_rows)
              .groupBy("file").agg(F.array_sort(F.collect_list(F.struct("row_idx", "cells"))).alias("_f")))
    df = shape.join(filled, "file", "left").join(firsts, "file", "left")
    positions = F.sequence(F.lit(0), F.col("colunas") - 1)
    nomes = F.transform(positions, lambda j: F.coalesce(F.get(F.col("header"), j),
                                                        F.concat(F.lit("Unnamed: "), j.cast("string"))))
    nulos = F.transform(positions, lambda j: F.col("linhas") - F.coalesce(F.element_at(F.col("filled"), j), F.lit(0)))
    df = df.withColumn("nomes", F.when(F.col("colunas") > 0, nomes).otherwise(F.array().cast("array<string>")))
    df = df.withColumn("nulos", F.when(F.col("colunas") > 0, nulos).otherwise(F.array().cast("array<bigint>")))
    return df.select(
        "file", "linhas", "colunas", "nomes", F.col("nulos").cast("array<bigint>").alias("nulos"),
        F.coalesce(F.transform("_f", lambda s: s["cells"]), F.array().cast("array<array<string>>")).alias("primeiras"),
        F.filter("nomes", lambda x: _contains_any(F.lower(x), STRUCTURE_GEO)).alias("geograficas"),
        F.filter("nomes", lambda x: _contains_any(F.lower(x), STRUCTURE_PRICE)).alias("precos"))


# A minus sign, digits, and a decimal comma or point with more digits.
NUMBER = r"-?[0-9]+([.,][0-9]+)?"


def workbook_contents(grid: DataFrame) -> DataFrame:
    """What every workbook holds below its header: ``file, cabecalho, linhas, colunas, nomes, tipos, nulos``.

    ``nomes``, ``tipos`` and ``nulos`` have one element per column: the header
    cell, the type ('numero', 'texto', 'misto', or 'vazio' without any cell) and
    the number of null or missing cells.  Cells are counted per file and
    position with combining aggregates, so a file may hold most of the grid.
    """
    headers = workbook_headers(grid).select("file", "header_row_idx", "header")
    rows = grid.select("file", "row_idx", "cells").join(headers.select("file", "header_row_idx"), "file")
    below = F.col("row_idx") > F.col("header_row_idx")
    shape = rows.groupBy("file").agg(F.count_if(below).alias("linhas"), F.max(F.size("cells")).alias("colunas"))
    cells = rows.where(below).select("file", F.posexplode("cells").alias("pos", "cell")).where(F.col("cell").isNotNull())
    counts = cells.groupBy("file", "pos").agg(
        F.count(F.lit(1)).alias("filled"), F.count_if(strip_edges("cell").rlike(f"^{NUMBER}$")).alias("numbers"))
    columns = counts.groupBy("file").agg(F.map_from_entries(F.collect_list(F.struct("pos", F.struct("filled", "numbers")))).alias("counts"))
    found = shape.join(headers, "file").join(columns, "file", "left")
    own = F.transform(F.when(F.col("colunas") > 0, F.sequence(F.lit(0), F.col("colunas") - 1)).otherwise(F.array().cast("array<int>")),
                      lambda j: F.struct(F.get("header", j).alias("name"), F.try_element_at("counts", j).alias("n")))

    def kind(n: Column) -> Column:
        return F.when(n["filled"].isNull(), "vazio").when(n["numbers"] == n["filled"], "numero").when(
            n["numbers"] == 0, "texto").otherwise("misto")

    return found.withColumn("own", own).select(
        "file", F.col("header_row_idx").cast("int").alias("cabecalho"), "linhas", "colunas",
        F.transform("own", lambda c: c["name"]).alias("nomes"), F.transform("own", lambda c: kind(c["n"])).alias("tipos"),
        F.transform("own", lambda c: F.col("linhas") - F.coalesce(c["n"]["filled"], F.lit(0))).alias("nulos"))


def survey_tables(grid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both survey kinds in two passes over the grid.

    One aggregation finds every file's header (summary and station markers
    by file kind) and one join places the cells of every data row, so the
    grid is scanned twice whatever the number of kinds.  Returns the
    combined rows (every column of both kinds, plus ``tipo_dados``; columns
    of the other kind are null) and the per-file table of skipped files.
    """
    all_columns = list(dict.fromkeys(SUMMARY_COLUMNS + STATION_COLUMNS))
    names = F.transform("header", lambda x: normalise_name(clean_header(x)))
    headers = (survey_headers(grid)
               .withColumn("p", period_from_name(base_name(F.col("file"))))
               .withColumn("names", names))
    skipped = headers.where(F.col("p").isNull()).select(
        "file", base_name(F.col("file")).alias("arquivo"), F.col("tipo").alias("tipo_dados"),
        F.lit("sem periodo no nome").alias("motivo"))

    def position(c):
        kinds = [k for k, (_, cols) in SURVEY_KINDS.items() if c in cols]
        pos = F.array_position("names", c).cast("int") - 1
        return F.when(F.col("tipo").isin(*kinds), pos).otherwise(F.lit(-1))

    positions = headers.where(F.col("p").isNotNull()).select(
        "file", "tipo", "header_row_idx", "p", *[position(c).alias(f"pos_{c}") for c in all_columns])
    data = grid.select("file", "row_idx", "cells").where(F.exists("cells", lambda x: x.isNotNull()))
    joined = with_positions(data, positions)
    rows = joined.select(
        *[F.get("cells", F.col(f"pos_{c}")).alias(c) for c in all_columns],
        *[F.col(f"p.{k}").alias(k) for k in ("data_inicio", "data_fim", "ano", "mes", "semana_ano", "periodo_string")],
        F.col("tipo").alias("tipo_dados"), base_name(F.col("file")).alias("arquivo_origem"))
    return rows, skipped


def select_kind(rows: DataFrame, kind: str) -> DataFrame:
    """One kind's typed table from the combined survey rows."""
    _, columns = SURVEY_KINDS[kind]
    return rows.where(F.col("tipo_dados") == kind).select(*columns, *PROVENANCE_COLUMNS)
