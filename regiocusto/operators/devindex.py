"""Municipal development-index table from ranking pages.

Per page the index table is located by header text (tier 1) or by row
content (tier 2); pages without such a table fall back to a fixed pattern
over the raw HTML.  Rows are validated, banded, title-cased and
de-duplicated on (municipio, uf) keeping the first in page and row order;
the de-duplication is a ``min(struct)`` aggregation, so a city repeated on
many pages never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiocusto.functions.classify import index_band
from regiocusto.operators.tables import dedup_by_key
from regiocusto.functions.text import parse_decimal_comma, parse_rank, split_name_state, strip_edges, title_case

SCORES = ("idhm_2010", "idhm_renda_2010", "idhm_longevidade_2010", "idhm_educacao_2010")
TABLE_METHOD = "Web Scraping - Tabela HTML Específica"
PATTERN_METHOD = "Web Scraping - Regex HTML"
CENSUS_YEAR = 2010

# Row-content markers of an index table row: a rank like '7 º', a score like
# '0,812' and a state code like '(SP)'.
ROW_MARKERS = (r"\d+\s*º", r"0,\d{3}", r"\([A-Z]{2}\)")

# Fallback pattern over raw HTML: rank, name, state code and four scores.
ROW_PATTERN = (r"(?U)<td>(\d+)\s*º</td>\s*<td>([^<]+?)\s*\(([A-Z]{2})\)</td>"
               r"\s*<td>(\d+,\d{3})</td>\s*<td>(\d+,\d{3})</td>\s*<td>(\d+,\d{3})</td>\s*<td>(\d+,\d{3})</td>")


def _table_flags(rows: DataFrame) -> DataFrame:
    """Row-level tier markers: header text (tier 1 parts) and row content (tier 2)."""
    ths = F.transform("th_cells", lambda x: F.lower(strip_edges(x)))
    joined = F.array_join("cells", " ")
    return rows.select(
        "*",
        F.exists(ths, lambda x: x.contains("ranking") & x.contains("idhm")).alias("_both"),
        F.exists(ths, lambda x: x.contains("município")).alias("_mun"),
        F.exists(ths, lambda x: x.contains("idhm")).alias("_idhm"),
        ((F.size("cells") >= 3) & joined.rlike("(?U)" + ROW_MARKERS[0])
         & joined.rlike("(?U)" + ROW_MARKERS[1]) & joined.rlike(ROW_MARKERS[2])).alias("_content"))


def _tier(both, mun, idhm, content):
    return F.when(both | (mun & idhm), F.lit(1)).when(content, F.lit(2))


def find_index_tables(rows: DataFrame) -> DataFrame:
    """Per page: the chosen table and its tier (1 by header text, 2 by row content)."""
    per_table = _table_flags(rows).groupBy("page_id", "table_idx").agg(
        *[F.bool_or(c).alias(c) for c in ("_both", "_mun", "_idhm", "_content")])
    tier = _tier(F.col("_both"), F.col("_mun"), F.col("_idhm"), F.col("_content"))
    best = (per_table.withColumn("tier", tier).where(F.col("tier").isNotNull())
            .groupBy("page_id").agg(F.min(F.struct("tier", "table_idx")).alias("b")))
    return best.select("page_id", F.col("b.table_idx").cast("int").alias("table_idx"), F.col("b.tier").cast("int").alias("tier"))


def chosen_table_rows(rows: DataFrame) -> DataFrame:
    """The rows of each page's chosen table, decided with windows over the page's own rows.

    A page's rows are bounded by the page's size, so partitioning by page
    never concentrates work, and the parsed rows are consumed once.
    """
    flagged = _table_flags(rows)
    table = Window.partitionBy("page_id", "table_idx")
    tier = _tier(*[F.bool_or(c).over(table) for c in ("_both", "_mun", "_idhm", "_content")])
    with_tier = flagged.withColumn("tier", tier)
    pick = F.min(F.when(F.col("tier").isNotNull(), F.struct("tier", "table_idx"))).over(Window.partitionBy("page_id"))
    chosen = with_tier.withColumn("_pick", pick)
    return chosen.where(F.col("_pick.table_idx") == F.col("table_idx")).drop(
        "_both", "_mun", "_idhm", "_content", "_pick")


def rows_by_pattern(pages: DataFrame) -> DataFrame:
    """Index rows matched by the fixed pattern over each page's raw HTML (no range check)."""
    matches = pages.select("page_id", F.posexplode(F.regexp_extract_all("html", F.lit(ROW_PATTERN), 0)).alias("match_idx", "m"))
    g = [F.regexp_extract("m", ROW_PATTERN, i) for i in range(1, 8)]
    return matches.select(
        "page_id", F.col("match_idx").cast("int"),
        g[0].try_cast("int").alias("ranking"), strip_edges(g[1]).alias("municipio"), g[2].alias("uf"),
        *[parse_decimal_comma(g[3 + i]).alias(s) for i, s in enumerate(SCORES)])


def _table_candidates(chosen_rows: DataFrame) -> DataFrame:
    """Parsed fields of every chosen-table row, with ``_valid`` telling whether it passes the checks."""
    def cell(i):
        return F.get("cells", i)

    name_state = split_name_state(cell(1))
    out = chosen_rows.select(
        "page_id", F.col("row_idx").alias("ord"), (F.size("cells") >= 6).alias("_wide"),
        parse_rank(cell(0)).alias("ranking"), name_state["nome"].alias("nome"), name_state["uf"].alias("uf"),
        *[parse_decimal_comma(cell(2 + i)).alias(s) for i, s in enumerate(SCORES)])
    valid = (F.col("_wide") & F.col("ranking").isNotNull() & (F.col("ranking") > 0) & (F.length("nome") > 2)
             & F.col("idhm_2010").between(0, 1))
    for s in SCORES:
        valid = valid & F.col(s).isNotNull()
    return out.withColumn("_valid", F.coalesce(valid, F.lit(False))).drop("_wide") \
        .withColumn("metodo_coleta", F.lit(TABLE_METHOD))




def pattern_index_rows(pages: DataFrame) -> DataFrame:
    m = rows_by_pattern(pages)
    return (m.where(F.col("idhm_2010").between(0, 1))
            .select("page_id", F.col("match_idx").alias("ord"), "ranking", F.col("municipio").alias("nome"), "uf",
                    *SCORES)
            .withColumn("metodo_coleta", F.lit(PATTERN_METHOD)))


ROW_FIELDS = ("ord", "ranking", "nome", "uf", *SCORES, "metodo_coleta")


def index_rows(pages: DataFrame, rows: DataFrame) -> DataFrame:
    """All extracted rows of ranking pages before de-duplication, with provenance.

    ``rows`` are the parsed table rows of the ranking pages and are read
    once.  Every chosen-table row enters one union, marked as coming from a
    table (and carrying its fields only when valid); the pattern fallback
    runs as a JVM regex over every ranking page and enters the same union.
    A window over each page then keeps the pattern rows only where the page
    has no chosen table, so the parsed rows need no second pass.
    """
    ranking = pages.where(F.col("kind") == "ranking")
    tables = _table_candidates(chosen_table_rows(rows)).select(
        "page_id", F.lit(1).alias("_table"),
        F.when(F.col("_valid"), F.struct(*ROW_FIELDS)).alias("r"))
    patterns = pattern_index_rows(ranking).select("page_id", F.lit(0).alias("_table"), F.struct(*ROW_FIELDS).alias("r"))
    both = tables.unionByName(patterns)
    has_table = F.max("_table").over(Window.partitionBy("page_id"))
    kept = (both.withColumn("_has", has_table)
            .where(F.col("r").isNotNull() & ((F.col("_table") == 1) | (F.col("_has") == 0)))
            .select("page_id", "r.*"))
    meta = ranking.select("page_id", F.col("url").alias("url_fonte"), F.col("fetched_at").alias("timestamp_coleta"))
    return kept.join(meta, "page_id")


def development_index(extracted: DataFrame) -> DataFrame:
    """Banded, title-cased rows, first per (municipio, uf) in page and row order."""
    df = extracted.withColumn("municipio", title_case(F.col("nome")))
    first = dedup_by_key(df.select("municipio", "uf", "page_id", "ord", "ranking", *SCORES, "url_fonte",
                                   "timestamp_coleta", "metodo_coleta"),
                         ["municipio", "uf"], ["page_id", "ord"])
    return first.select(
        F.col("ranking").cast("int").alias("ranking_nacional"), "municipio", "uf", *SCORES,
        index_band(F.col("idhm_2010")).alias("categoria_idh"), "url_fonte", "timestamp_coleta", "metodo_coleta",
        F.lit(CENSUS_YEAR).alias("ano_censo"))


def pages_without_rows(pages: DataFrame, extracted: DataFrame) -> DataFrame:
    ranking = pages.where(F.col("kind") == "ranking")
    return ranking.join(extracted.select("page_id"), "page_id", "left_anti").select("page_id", "url", "fetched_at")


def index_overview(index: DataFrame) -> DataFrame:
    """Count and mean score with the highest- and lowest-scoring cities (ties to the best rank)."""
    who = F.struct("municipio", "uf", "idhm_2010")
    best = F.min_by(who, F.struct(-F.col("idhm_2010"), "ranking_nacional", "municipio", "uf"))
    worst = F.min_by(who, F.struct(F.col("idhm_2010"), "ranking_nacional", "municipio", "uf"))
    agg = index.agg(F.count(F.lit(1)).alias("municipios"), F.avg("idhm_2010").alias("idhm_medio"),
                    best.alias("b"), worst.alias("w"))
    return agg.select("municipios", "idhm_medio",
                      F.col("b.municipio").alias("maior_municipio"), F.col("b.uf").alias("maior_uf"),
                      F.col("b.idhm_2010").alias("maior_idhm"),
                      F.col("w.municipio").alias("menor_municipio"), F.col("w.uf").alias("menor_uf"),
                      F.col("w.idhm_2010").alias("menor_idhm"))


def state_index_summary(index: DataFrame, n: int = 10) -> DataFrame:
    """The n states with most scored cities, with their mean score."""
    return (index.where(F.col("uf").isNotNull()).groupBy("uf")
            .agg(F.count(F.lit(1)).alias("municipios"), F.avg("idhm_2010").alias("idhm_medio"))
            .orderBy(F.desc("municipios"), F.asc("uf")).limit(n))


def best_per_group(index: DataFrame, group: str = "uf") -> DataFrame:
    """Highest-scoring city per group (state by default); ties to the lowest rank, then name."""
    best = F.min_by(F.struct("municipio", "ranking_nacional", "idhm_2010"),
                    F.struct(-F.col("idhm_2010"), "ranking_nacional", "municipio"))
    return (index.where(F.col(group).isNotNull()).groupBy(group).agg(best.alias("b"))
            .select(group, "b.municipio", "b.ranking_nacional", "b.idhm_2010"))


def top_ranked(index: DataFrame, n: int = 20) -> DataFrame:
    return (index.select("ranking_nacional", "municipio", "uf", *SCORES, "categoria_idh")
            .orderBy(F.asc_nulls_last("ranking_nacional"), F.asc_nulls_last("municipio"), F.asc_nulls_last("uf"))
            .limit(n))
