"""Catalog of weekly survey workbook links found on listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiocusto.functions.classify import link_kind
from regiocusto.functions.periods import DATE_PAIR


def filter_survey_links(links: DataFrame) -> DataFrame:
    """Keep hrefs ending '.xlsx' and holding 'arquivos-lpc' (case-sensitive), 'resumo' or
    'revendas' in any case, and a date pair."""
    low = F.lower(F.col("href"))
    keep = (F.col("href").endswith(".xlsx") & F.col("href").contains("arquivos-lpc")
            & (low.contains("resumo") | low.contains("revendas")) & F.col("href").rlike(DATE_PAIR))
    return links.where(keep)


def survey_link_catalog(links: DataFrame) -> DataFrame:
    """Survey workbook links with kind, period, year and file name; duplicates stay."""
    df = filter_survey_links(links)
    start = F.regexp_extract("href", DATE_PAIR, 1)
    end = F.regexp_extract("href", DATE_PAIR, 2)
    return df.select(
        "page_id", "link_idx", "url",
        link_kind(F.col("href"), F.col("text")).alias("tipo"),
        F.concat(start, F.lit("_"), end).alias("periodo"),
        F.substring(start, 1, 4).cast("int").alias("ano"),
        F.col("text").alias("texto_link"),
        F.substring_index("href", "/", -1).alias("nome_arquivo"))


def canonical_file_name(catalog: DataFrame) -> DataFrame:
    name = F.concat(F.col("tipo"), F.lit("_"), F.col("periodo"), F.lit(".xlsx"))
    return catalog.select("page_id", "link_idx", name.alias("nome_canonico"),
                          (name == F.col("nome_arquivo")).alias("igual_ao_link"))


def links_by_kind(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("tipo").agg(F.count(F.lit(1)).alias("arquivos"), F.count_distinct("ano").alias("anos"))
