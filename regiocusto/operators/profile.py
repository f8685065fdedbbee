"""Table profiling: types, nulls, duplicates, per-column statistics.

The profiled table is any DataFrame.  An order column (the row order of the
source sheet) is excluded from every comparison and count, and NaN counts
as null.  Statistics of all columns come from one wide aggregation, and
per-value work (distinct values, frequencies, first appearances) from one
long ``(coluna, valor)`` table, so the number of Spark jobs does not grow
with the number of columns.  Top-k per column is ``row_number() <= k``,
which Spark plans as a group limit applied before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiocusto.operators.stats import approx_distinct, values_at_ranks

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
DATETIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def type_name(dtype: T.DataType) -> str:
    """Spark's short type name; timestamps without zone are reported as 'timestamp'."""
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def type_class(dtype: T.DataType) -> str:
    if isinstance(dtype, NUMERIC):
        return "numerica"
    if isinstance(dtype, T.StringType):
        return "texto"
    if isinstance(dtype, DATETIME):
        return "datahora"
    return "outra"


def profiled_columns(df: DataFrame, exclude=("row_id",)) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in exclude]


def clean_value(field: T.StructField) -> Column:
    """The column with NaN turned into null."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.nanvl(c, F.lit(None).cast(field.dataType))
    return c


def as_text(field: T.StructField) -> Column:
    """Value as text; timestamps as 'YYYY-MM-DD HH:MM:SS'."""
    c = clean_value(field)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def normalised(df: DataFrame, fields) -> DataFrame:
    return df.select(*[clean_value(f).alias(f.name) for f in fields])


def _long_values(df: DataFrame, fields, order: str | None) -> DataFrame:
    """One row per (row, column): ``coluna, valor`` (text), plus the order column."""
    entries = F.explode(F.array(*[F.struct(F.lit(f.name).alias("coluna"), as_text(f).alias("valor"))
                                  for f in fields]))
    cols = [order] if order else []
    return df.select(*cols, entries.alias("e")).select(*cols, "e.coluna", "e.valor")


def _rows(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def null_counts(df: DataFrame, fields) -> DataFrame:
    """One row per column: its name, the table's rows and the non-null values."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(clean_value(f)).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [F.struct(F.lit(f.name).alias("coluna"), F.col("_rows").alias("linhas"), F.col(f"n{i}").alias("preenchidos"))
            for i, f in enumerate(fields)]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def column_stats(df: DataFrame, fields, approx: bool = False) -> DataFrame:
    """One row per column: non-null count, distinct count, min, max, mean and exact median.

    Numeric columns get the numeric statistics, others null.  The exact median
    orders each column's distinct values in ranges, so no task holds a whole
    column; ``approx=True`` saves that step with ``percentile_approx`` (1e-4
    rank error) and counts distinct values with Theta sketches.
    """
    numeric = [f for f in fields if isinstance(f.dataType, NUMERIC)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = clean_value(f)
        aggs += [F.count(c).alias(f"n{i}"),
                 (approx_distinct(c.cast("string")) if approx else F.count_distinct(c)).alias(f"d{i}")]
        if f in numeric:
            x = c.cast("double")
            aggs += [F.min(x).alias(f"mi{i}"), F.max(x).alias(f"ma{i}"), F.avg(x).alias(f"me{i}"),
                     (F.percentile_approx(x, 0.5, 10000).cast("double") if approx else F.lit(None).cast("double")).alias(f"md{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        num = f in numeric
        none = F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(f.name).alias("coluna"), F.lit(type_name(f.dataType)).alias("tipo"),
            F.col("_rows").alias("linhas"), F.col(f"n{i}").alias("preenchidos"),
            F.col(f"d{i}").alias("valores_unicos"),
            (F.col(f"mi{i}") if num else none).alias("minimo"),
            (F.col(f"ma{i}") if num else none).alias("maximo"),
            (F.col(f"me{i}") if num else none).alias("media"),
            (F.col(f"md{i}") if num else none).alias("mediana")))
    stats = wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    if approx or not numeric:
        return stats
    long = df.select(F.inline(F.array(*[F.struct(F.lit(f.name).alias("coluna"), clean_value(f).cast("double").alias("x"))
                                        for f in numeric]))).where(F.col("x").isNotNull())
    middle = values_at_ranks(long, ["coluna"], "x", {"lo": lambda n: F.floor((n + 1) / 2), "hi": lambda n: F.ceil((n + 1) / 2)})
    medians = middle.select("coluna", ((F.col("lo") + F.col("hi")) / 2).alias("mediana"))
    return stats.drop("mediana").join(medians, "coluna", "left")


def example_values(df: DataFrame, fields, order: str = "row_id", k: int = 5) -> DataFrame:
    """First k distinct values of each column in row order; null takes a slot and is then dropped."""
    long = _long_values(df, fields, order)
    firsts = long.groupBy("coluna", "valor").agg(F.min(order).alias("_first"))
    w = Window.partitionBy("coluna").orderBy("_first")
    top = firsts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    joined = top.groupBy("coluna").agg(
        F.array_sort(F.collect_list(F.when(F.col("valor").isNotNull(), F.struct("_first", "valor")))).alias("_v"))
    out = joined.select("coluna", F.array_join(F.transform("_v", lambda s: s["valor"]), ", ").alias("exemplos"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "coluna string")
    return names.join(out, "coluna", "left").select("coluna", F.coalesce("exemplos", F.lit("")).alias("exemplos"))


def top_values(df: DataFrame, fields, k: int = 3) -> DataFrame:
    """The k most frequent non-null values per column, ties by value; share of all rows."""
    long = _long_values(df, fields, None).where(F.col("valor").isNotNull())
    counts = long.groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("contagem"))
    w = Window.partitionBy("coluna").orderBy(F.desc("contagem"), F.asc("valor"))
    top = counts.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= k)
    return top.select("coluna", "posicao", "valor", "contagem",
                      (F.col("contagem") * 100.0 / _rows(df)).alias("pct"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null value, most frequent first."""
    vals = df.select(F.col(column).cast("string").alias("valor")).where(F.col("valor").isNotNull())
    total = vals.select(F.count(F.lit(1))).scalar()
    return (vals.groupBy("valor").agg(F.count(F.lit(1)).alias("contagem"))
            .withColumn("pct", F.col("contagem") * 100.0 / total)
            .orderBy(F.desc("contagem"), F.asc("valor")))


def duplicate_groups(df: DataFrame, fields, order: str = "row_id") -> DataFrame:
    """Groups of rows equal in all profiled columns (nulls equal), with size and least order value.

    Counting combines map-side, so a group of copies holding a large share
    of the rows costs no more than any other group.
    """
    keys = [f.name for f in fields]
    clean = df.select(order, *[clean_value(f).alias(f.name) for f in fields])
    return clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("tamanho"), F.min(order).alias("grupo"))


def duplicate_stats(df: DataFrame, fields, order: str = "row_id") -> DataFrame:
    """Rows beyond the first of each identical group, and their percent."""
    groups = duplicate_groups(df, fields, order)
    agg = groups.agg(F.coalesce(F.sum("tamanho"), F.lit(0)).alias("_rows"),
                     F.coalesce(F.sum(F.col("tamanho") - 1), F.lit(0)).alias("duplicadas"))
    return agg.select(F.col("duplicadas").cast("long"),
                      F.coalesce(F.try_divide(F.col("duplicadas") * 100.0, F.col("_rows")), F.lit(0.0)).alias("pct_duplicadas"))


def duplicate_rows(df: DataFrame, fields, order: str = "row_id") -> DataFrame:
    """Every member of every duplicate group, with the group's least order value and size.

    The duplicate groups are joined back on all profiled columns with
    null-safe equality; adaptive execution broadcasts the group table when
    it is small and splits a skewed group otherwise.
    """
    keys = [f.name for f in fields]
    groups = duplicate_groups(df, fields, order).where(F.col("tamanho") > 1)
    clean = df.withColumns({f"_k_{f.name}": clean_value(f) for f in fields})
    cond = [clean[f"_k_{k}"].eqNullSafe(groups[k]) for k in keys]
    joined = clean.join(groups, cond)
    return joined.select(clean[order], groups["grupo"], groups["tamanho"], *[clean[k] for k in keys])


def missing_report(stats: DataFrame) -> DataFrame:
    nulls = F.col("linhas") - F.col("preenchidos")
    return (stats.select("coluna", nulls.alias("valores_faltantes"),
                         F.try_divide(nulls * 100.0, F.col("linhas")).alias("percentual"))
            .where(F.col("valores_faltantes") > 0)
            .orderBy(F.desc("percentual"), F.asc("coluna")))


def fill_rate(stats: DataFrame) -> DataFrame:
    empty = F.sum(F.when(F.col("preenchidos") == 0, 1).otherwise(0)).over(Window.partitionBy())
    return stats.select("coluna", "preenchidos",
                        F.round(F.try_divide(F.col("preenchidos") * 100.0, F.col("linhas")), 2).alias("pct_preenchido"),
                        empty.cast("int").alias("colunas_vazias"))


def column_profile(df: DataFrame, fields, order: str = "row_id", approx: bool = False) -> DataFrame:
    """Per column: type, distinct values, nulls and their percent, numeric statistics or examples."""
    stats = column_stats(df, fields, approx)
    text_fields = [f for f in fields if not isinstance(f.dataType, NUMERIC)]
    examples = example_values(df, text_fields, order) if text_fields else None
    nulls = F.col("linhas") - F.col("preenchidos")
    out = stats.select(
        "coluna", "tipo", "valores_unicos", nulls.alias("valores_faltantes"),
        F.round(F.try_divide(nulls * 100.0, F.col("linhas")), 2).alias("pct_faltantes"),
        "minimo", "maximo", F.round("media", 2).alias("media"), F.round("mediana", 2).alias("mediana"))
    if examples is not None:
        out = out.join(examples, "coluna", "left")
    else:
        out = out.withColumn("exemplos", F.lit(None).cast("string"))
    return out


def dataset_summary(df: DataFrame, fields) -> DataFrame:
    """Rows, columns, cells, null cells, duplicate rows, columns per class and logical bytes.

    One pass: rows are grouped by all profiled columns (identical rows share
    their null count and size), then a global aggregate over the groups.
    """
    keys = [f.name for f in fields]
    nulls = sum((F.when(F.col(f.name).isNull(), 1).otherwise(0) for f in fields), F.lit(0))

    def size(f):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.coalesce(F.octet_length(c), F.lit(0))
        if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType, T.FloatType, T.DateType)):
            return F.when(c.isNotNull(), 4).otherwise(0)
        return F.when(c.isNotNull(), 8).otherwise(0)

    nbytes = sum((size(f) for f in fields), F.lit(0))
    groups = normalised(df, fields).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_nulls", nulls).withColumn("_bytes", nbytes)
    classes = [type_class(f.dataType) for f in fields]
    out = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("linhas"),
        F.coalesce(F.sum(F.col("_nulls") * F.col("_n")), F.lit(0)).alias("celulas_nulas"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicadas"),
        F.coalesce(F.sum(F.col("_bytes") * F.col("_n")), F.lit(0)).alias("bytes_logicos"))
    return out.select(
        F.col("linhas").cast("long"), F.lit(len(fields)).alias("colunas"),
        (F.col("linhas") * len(fields)).cast("long").alias("celulas"),
        F.col("celulas_nulas").cast("long"), F.col("duplicadas").cast("long"),
        F.lit(classes.count("numerica")).alias("numericas"), F.lit(classes.count("texto")).alias("texto"),
        F.lit(classes.count("datahora")).alias("datahora"), F.col("bytes_logicos").cast("long"))


def classify_column_types(df: DataFrame) -> DataFrame:
    """Columns per Spark type name, with class and sorted names (from the schema)."""
    rows = [(type_name(f.dataType), type_class(f.dataType), f.name) for f in df.schema.fields]
    schema = df.sparkSession.createDataFrame(rows, "tipo string, classe string, nome string")
    return schema.groupBy("tipo", "classe").agg(
        F.count(F.lit(1)).cast("int").alias("colunas"), F.array_sort(F.collect_list("nome")).alias("nomes"))
