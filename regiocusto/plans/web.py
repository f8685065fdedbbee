"""Web page jobs: links, table rows, the development-index table and the
survey link catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from regiocusto import tables
from regiocusto.operators import devindex, links
from regiocusto.sinks.snapshots import write_snapshot
from regiocusto.sources import html


def _pages(spark, data_dir):
    return tables.load(spark, data_dir, "web_pages")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of every web page with its text, in document order."""
    return html.extract_links(_pages(spark, data_dir)).select("page_id", "link_idx", "href", "text")


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row of every web page as its stripped cell texts."""
    return html.extract_table_rows(_pages(spark, data_dir)).select("page_id", "table_idx", "row_idx", "cells", "n_th")


def find_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the table that holds development-index rows, by header text first, else by row content."""
    return devindex.find_index_tables(html.extract_table_rows(_pages(spark, data_dir)))


def extract_rows_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development-index rows matched by a fixed pattern over the raw HTML of ranking pages without an index table."""
    pages = _pages(spark, data_dir)
    ranking = pages.where("kind = 'ranking'")
    chosen = devindex.find_index_tables(html.extract_table_rows(ranking))
    # The short matches are joined, not the pages.
    return devindex.rows_by_pattern(ranking).join(chosen, "page_id", "left_anti")


def _extracted(spark, data_dir):
    pages = _pages(spark, data_dir)
    rows = html.extract_table_rows(pages.where("kind = 'ranking'"))
    return pages, devindex.index_rows(pages, rows)


def development_index_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, banded, de-duplicated municipal development-index table from the ranking pages."""
    return devindex.development_index(_extracted(spark, data_dir)[1])


def write_development_index(spark: SparkSession, data_dir: str, out_dir: str,
                            run_time: dt.datetime | None = None) -> str:
    """Write the development-index table as a stamped CSV snapshot with a header."""
    return write_snapshot(development_index_table(spark, data_dir), out_dir, "idh_municipios", run_time)


def pages_without_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking pages from which no development-index row could be extracted."""
    pages, extracted = _extracted(spark, data_dir)
    return devindex.pages_without_rows(pages, extracted)


def index_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of municipal scores with the highest- and lowest-scoring cities."""
    return devindex.index_overview(development_index_table(spark, data_dir))


def state_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the most scored cities, with their mean score."""
    return devindex.state_index_summary(development_index_table(spark, data_dir))


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring city of each state."""
    return devindex.best_per_group(development_index_table(spark, data_dir))


def top_ranked_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-ranked cities of the development index."""
    return devindex.top_ranked(development_index_table(spark, data_dir))


def survey_link_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey workbook links found on the pages, with kind, period, year and file name."""
    return links.survey_link_catalog(html.extract_links(_pages(spark, data_dir)))


def canonical_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical local file name of each catalogued survey link and whether the link already uses it."""
    return links.canonical_file_name(survey_link_catalog(spark, data_dir))


def links_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of survey links and distinct years per link kind."""
    return links.links_by_kind(survey_link_catalog(spark, data_dir))
