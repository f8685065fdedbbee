"""End-to-end builds: each reads the raw tables, runs one family of jobs and
writes its outputs under ``out_dir``, returning the written paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from regiocusto.plans import basket, fuel, macro, web
from regiocusto.sinks.snapshots import write_snapshot


def build_summary_survey(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """All weekly summary workbooks as one typed table (with the station table and the skipped files)."""
    return fuel.write_survey_tables(spark, data_dir, out_dir, mode)


def build_station_survey(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> str:
    """All weekly per-station workbooks as one typed table."""
    path = f"{out_dir}/survey_station"
    fuel.survey_station_ingest(spark, data_dir).write.mode(mode).parquet(path)
    return path


def build_fuel_indices(spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists") -> dict:
    """Per-category survey rows and monthly indices, plus the regional index."""
    paths = fuel.write_fuel_indices(spark, data_dir, out_dir, mode=mode)
    paths["regional_index"] = fuel.write_regional_index(spark, data_dir, out_dir, mode=mode)
    return paths


def build_link_catalog(spark: SparkSession, data_dir: str, out_dir: str, run_time: dt.datetime | None = None) -> str:
    """The catalog of survey workbook links, newest first, as a stamped CSV snapshot."""
    catalog = web.survey_link_catalog(spark, data_dir).orderBy("ano", "periodo", ascending=False)
    return write_snapshot(catalog, out_dir, "links_combustiveis", run_time)


def build_development_index(spark: SparkSession, data_dir: str, out_dir: str,
                            run_time: dt.datetime | None = None) -> str:
    """The municipal development-index table as a stamped CSV snapshot."""
    return web.write_development_index(spark, data_dir, out_dir, run_time)


def build_tax_table(spark: SparkSession, data_dir: str, out_dir: str, run_time: dt.datetime | None = None) -> str:
    """The state tax table as a stamped CSV snapshot."""
    return macro.write_state_tax_snapshot(spark, data_dir, out_dir, run_time)


def build_basket_report(spark: SparkSession, data_dir: str, out_dir: str, run_time: dt.datetime | None = None,
                        mode: str = "errorifexists") -> dict:
    """The long basket table and its report tables."""
    return basket.write_basket_report(spark, data_dir, out_dir, run_time, mode)


def build_survey_from_landing(spark: SparkSession, landing_dir: str, out_dir: str, pattern: str = "*.xlsx",
                              mode: str = "errorifexists") -> dict:
    """Decode landed survey workbooks and write the typed survey tables, plus the unreadable files.

    The decoded cell grid has the same shape as a landed grid table, so the
    same two-pass ingest builds both survey kinds from it.  The grid is
    written once first, so the workbooks are decoded a single time.
    """
    from regiocusto.sources import grids, landing, workbooks
    decoded = workbooks.read_sheets(landing.read_landed_payloads(spark, landing_dir, pattern), first_sheet_only=True)
    grid_path = f"{out_dir}/survey_grid"
    decoded.write.mode(mode).parquet(grid_path)
    written = spark.read.parquet(grid_path)
    errors_path = f"{out_dir}/unreadable_files"
    written.where("error IS NOT NULL").select("file", "error").write.mode(mode).parquet(errors_path)
    rows, skipped = grids.survey_tables(written.where("error IS NULL").drop("error"))
    out = {"survey_grid": grid_path, "unreadable_files": errors_path}
    for kind, name in (("resumo", "survey_summary"), ("revendas", "survey_station")):
        path = f"{out_dir}/{name}"
        grids.select_kind(rows, kind).write.mode(mode).parquet(path)
        out[name] = path
    skipped_path = f"{out_dir}/survey_skipped"
    skipped.write.mode(mode).parquet(skipped_path)
    out["survey_skipped"] = skipped_path
    return out


def build_basket_from_landing(spark: SparkSession, landing_dir: str, labels, out_dir: str,
                              pattern: str = "cesta_basica_dieese_*.xlsx", run_time: dt.datetime | None = None,
                              mode: str = "errorifexists") -> dict:
    """Decode landed basket workbooks (converted to .xlsx) and write the long basket table.

    ``labels`` is the city label table (``position, city, uf``).  The decoded
    grid is written once; unreadable files are reported beside the table.
    """
    from regiocusto.operators import basket as basket_ops
    from regiocusto.sources import landing, workbooks
    decoded = workbooks.read_sheets(landing.read_landed_payloads(spark, landing_dir, pattern), first_sheet_only=True)
    grid_path = f"{out_dir}/basket_grid"
    decoded.write.mode(mode).parquet(grid_path)
    written = spark.read.parquet(grid_path)
    errors_path = f"{out_dir}/unreadable_files"
    written.where("error IS NOT NULL").select("file", "error").write.mode(mode).parquet(errors_path)
    long_path = f"{out_dir}/dados"
    long = basket_ops.long_table(written.where("error IS NULL").drop("error"), labels, run_time)
    long.write.mode(mode).parquet(long_path)
    return {"basket_grid": grid_path, "unreadable_files": errors_path, "dados": long_path}
