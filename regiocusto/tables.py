"""Loading the raw tables.

Each raw table is one Parquet dataset ``{data_dir}/{name}.parquet``.  Columns
are pruned and filters pushed to the scan by Catalyst, so loaders return the
plain scan and callers select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "survey_cells", "basket_cells", "payloads", "web_pages", "api_payloads",
    "attempts", "loan_book", "repayments", "basket_labels", "tax_baselines",
    "tax_factors", "municipalities", "borrower_income", "collection_actions", "price_quotes",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A raw table's path for a stream, be the table a single file or a folder of files.

    A stream takes a single file only by a pattern; this one matches the table alone.
    """
    return table_path(data_dir, f"{{{name}}}")
