"""Collection bookkeeping: landed-file inventories, payload checks, period
plans and per-run statistics of the attempts log."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiocusto.functions.classify import file_kind
from regiocusto.functions.numeric import kb
from regiocusto.functions.periods import year_from_name
from regiocusto.functions.text import base_name, strip_edges
from regiocusto.operators.windows import running_totals

BASKET_PREFIX = "cesta_basica_dieese_"
XLSX_MAGIC = "504B0304"
XLS_MAGIC = "D0CF11E0A1B11AE1"
SNIFF_BYTES = 500
MIN_XLSX_BYTES = 1000
STATUSES = ("sucesso", "falha", "existente")


def glob_to_regex(pattern: str) -> str:
    """Translate a shell glob (``*``, ``?``, ``[...]``) to an anchored Java regex."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + "$"


def file_inventory(payloads: DataFrame, pattern: str = "*.xls*") -> DataFrame:
    """Name and size of every landed file whose base name matches a glob (case-sensitive)."""
    name = base_name(F.col("path"))
    return (payloads.select("path", name.alias("nome"), F.col("length").alias("bytes"))
            .where(F.col("nome").rlike(glob_to_regex(pattern)))
            .withColumn("tamanho_kb", kb(F.col("bytes"))))


def basket_files(payloads: DataFrame) -> DataFrame:
    return payloads.where(base_name(F.col("path")).startswith(BASKET_PREFIX))


def files_by_year(payloads: DataFrame) -> DataFrame:
    """Basket files per year with total and mean size in KB, plus a grand-total row (ano null)."""
    df = basket_files(payloads).withColumn("ano", year_from_name(F.col("path"))).where(F.col("ano").isNotNull())
    out = df.rollup("ano").agg(
        F.count(F.lit(1)).alias("arquivos"),
        F.round(F.sum("length") / 1024.0, 2).alias("total_kb"),
        F.round(F.avg("length") / 1024.0, 2).alias("media_kb"))
    return out.select(F.col("ano").cast("int"), "arquivos", "total_kb", "media_kb")


def missing_years(payloads: DataFrame) -> DataFrame:
    """Years strictly between the first and last basket file year that have no file."""
    years = (basket_files(payloads).select(year_from_name(F.col("path")).alias("ano"))
             .where(F.col("ano").isNotNull()).distinct())
    bounds = years.agg(F.min("ano").alias("lo"), F.max("ano").alias("hi")).where(F.col("hi") - F.col("lo") >= 2)
    span = bounds.select(F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("ano"))
    return span.join(years, "ano", "left_anti").select(F.col("ano").cast("int"))


def first_n_files(payloads: DataFrame, n: int = 20) -> DataFrame:
    """The n landed files with the smallest path (binary order)."""
    return payloads.select("path", "length").orderBy("path").limit(n)


def sample_files(payloads: DataFrame, n: int = 3, seed: int = 42) -> DataFrame:
    """A repeatable pseudo-random pick of up to n basket files.

    Rows are ranked by a hash of the seed and the path, so the pick depends
    only on the seed and the set of files, never on partitioning; the top-n
    is taken with a bounded sort.
    """
    files = basket_files(payloads).select("path", "length").dropDuplicates(["path"])
    return files.orderBy(F.xxhash64(F.lit(seed), F.col("path")), F.col("path")).limit(n)


def sniff_format(content) -> F.Column:
    """Format of a payload from its leading bytes."""
    head = F.decode(F.substring(content, 1, SNIFF_BYTES), "ISO-8859-1")
    low = F.lower(head)
    return (F.when(F.hex(F.substring(content, 1, 4)) == XLSX_MAGIC, F.lit("xlsx"))
            .when(F.hex(F.substring(content, 1, 8)) == XLS_MAGIC, F.lit("xls"))
            .when(low.contains("<html") | low.contains("<!doctype"), F.lit("html"))
            .when(head.contains("<") & head.contains(">"), F.lit("markup"))
            .otherwise(F.lit("unknown")))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Judge every landed file: kind, sniffed format, validity and the first failing rule.

    Files named '.xlsx' need status 200, over 1000 bytes and the xlsx
    signature; other files need some bytes and a workbook signature.
    """
    df = payloads.select(
        "path", file_kind(F.col("path")).alias("kind"),
        F.coalesce(sniff_format(F.col("content")), F.lit("unknown")).alias("format"),
        "length", "status")
    xlsx = base_name(F.col("path")).endswith(".xlsx")
    reason = (F.when(xlsx & (F.coalesce(F.col("status"), F.lit(-1)) != 200), F.lit("status"))
              .when(F.col("length") <= 0, F.lit("empty"))
              .when(xlsx & (F.col("length") <= MIN_XLSX_BYTES), F.lit("too_small"))
              .when(xlsx & (F.col("format") != "xlsx"), F.lit("format"))
              .when(~xlsx & ~F.col("format").isin("xls", "xlsx"), F.lit("format")))
    return df.withColumn("valid", reason.isNull()).withColumn("reason", reason)


def workbook_report(payloads: DataFrame, contents: DataFrame) -> DataFrame:
    """Per landed file the reason why it can't be used, or what the workbook holds.

    ``contents`` has one row per decoded workbook (``file`` and its columns).  A
    valid file without decoded rows has the error 'leitura'.
    """
    judged = validate_payloads(payloads).select("path", "reason")
    found = judged.join(contents.withColumnRenamed("file", "path"), "path", "left")
    error = F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("linhas").isNull(), F.lit("leitura"))
    own = [c for c in contents.columns if c != "file"]
    return found.withColumn("erro", error).select("path", "erro", *[F.when(F.col("erro").isNull(), F.col(c)).alias(c) for c in own])


def route_payloads(payloads: DataFrame) -> DataFrame:
    """Files, bytes and valid files per kind, unknown kinds kept apart."""
    v = validate_payloads(payloads)
    return v.groupBy("kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("total_bytes"),
        F.count_if(F.col("valid")).alias("valid_files"))


def plan_periods(spark, as_of: dt.date, first_year: int = 2018, mode: str = "anual") -> DataFrame:
    """Basket periods a collection should hold as of a date.

    Past years are whole; the as-of year ends at the previous month, is whole
    in December and is not planned in January.  'anual' plans one
    'MMYYYY_MMYYYY' period per year, 'mensal' one per month.
    """
    last = as_of.month if as_of.month == 12 else as_of.month - 1
    years = spark.range(first_year, as_of.year + 1).select(F.col("id").cast("int").alias("ano"))
    years = years.withColumn("ultimo", F.when(F.col("ano") == as_of.year, F.lit(last)).otherwise(F.lit(12))) \
        .where(F.col("ultimo") >= 1)

    def code(m, y):
        return F.concat(F.lpad(m.cast("string"), 2, "0"), y.cast("string"))

    if mode == "anual":
        out = years.select("ano", F.concat(code(F.lit(1), F.col("ano")), F.lit("_"),
                                           code(F.col("ultimo"), F.col("ano"))).alias("periodo"))
    elif mode == "mensal":
        months = years.select("ano", F.explode(F.sequence(F.lit(1), F.col("ultimo"))).alias("m"))
        out = months.select("ano", F.concat(code(F.col("m"), F.col("ano")), F.lit("_"),
                                            code(F.col("m"), F.col("ano"))).alias("periodo"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return out


def pending_periods(planned: DataFrame, payloads: DataFrame) -> DataFrame:
    """Mark planned periods as 'existente' (a landed basket file names it) or 'pendente'.

    Period codes are pulled out of the file names (every '_MMYYYY_MMYYYY'
    occurrence) so the match is an equi-join, not a comparison of every
    period with every name.
    """
    names = basket_files(payloads).select(base_name(F.col("path")).alias("nome"))
    codes = names.select("nome", F.explode(F.regexp_extract_all(
        F.col("nome"), F.lit(r"(?=_(\d{6}_\d{6}))"), 1)).alias("periodo"))
    found = codes.groupBy("periodo").agg(F.min("nome").alias("arquivo"))
    out = planned.join(found, "periodo", "left")
    return out.select("periodo", F.col("ano").cast("int"),
                      F.when(F.col("arquivo").isNotNull(), F.lit("existente")).otherwise(F.lit("pendente")).alias("status"),
                      "arquivo")


# ---- attempts log ---------------------------------------------------------

def clean_attempts(attempts: DataFrame) -> DataFrame:
    """Drop verbatim repeats and add the normalised status ``st``."""
    return attempts.dropDuplicates().withColumn("st", F.lower(strip_edges(F.col("status"))))


def run_stats(attempts: DataFrame) -> DataFrame:
    """Per run: attempts (skips excluded), successes, failures, skips, rate, bytes and rows."""
    a = clean_attempts(attempts)
    ok = F.col("st") == "sucesso"
    out = a.groupBy("run_id").agg(
        F.count_if(F.col("st") != "existente").alias("tentativas"),
        F.count_if(ok).alias("sucessos"),
        F.count_if(F.col("st") == "falha").alias("falhas"),
        F.count_if(F.col("st") == "existente").alias("existentes"),
        F.coalesce(F.sum(F.when(ok, F.col("bytes"))), F.lit(0)).alias("bytes_total"),
        F.coalesce(F.sum(F.when(ok, F.col("rows"))), F.lit(0)).alias("linhas_total"))
    rate = F.coalesce(F.try_divide(F.col("sucessos") * 100.0, F.col("tentativas")), F.lit(0.0))
    return out.select("run_id", "tentativas", "sucessos", "falhas", "existentes",
                      rate.alias("taxa_sucesso"), "bytes_total", "linhas_total")


def _iso(ts):
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")


def run_log(attempts: DataFrame) -> DataFrame:
    """One log record per run: counts, collected files, errors, period range, start and end."""
    a = clean_attempts(attempts)
    ok = F.col("st") == "sucesso"
    year = F.when(F.col("period").rlike(r"^\d{6}_\d{6}$"), F.substring("period", 3, 4)) \
        .otherwise(F.substring("period", 1, 4))
    year = F.when(year.rlike(r"^\d+$"), year.try_cast("int"))
    item = F.struct(F.col("seq"), F.struct(
        F.col("file").alias("arquivo"), year.alias("ano"), F.col("period").alias("periodo"),
        kb(F.col("bytes")).alias("tamanho_kb"), _iso(F.col("ts")).alias("timestamp")).alias("v"))
    out = a.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_periodos"),
        F.count_if(ok).alias("sucessos"),
        F.count_if(F.col("st") == "falha").alias("falhas"),
        F.array_sort(F.collect_list(F.when(ok, item))).alias("_files"),
        F.array_sort(F.collect_list(F.when((F.col("st") == "falha") & F.col("error").isNotNull(),
                                           F.struct("seq", "error")))).alias("_errs"),
        F.min_by("period", "seq").alias("periodo_inicial"),
        F.max_by("period", "seq").alias("periodo_final"),
        F.min("ts").alias("_start"), F.max("ts").alias("_end"))
    return out.select(
        "run_id", "total_periodos", "sucessos", "falhas",
        F.transform("_files", lambda s: s["v"]).alias("arquivos_coletados"),
        F.transform("_errs", lambda s: s["error"]).alias("erros"),
        "periodo_inicial", "periodo_final",
        _iso(F.col("_start")).alias("inicio_coleta"), _iso(F.col("_end")).alias("fim_coleta"))


def running_progress(attempts: DataFrame, step: int = 5, include_last: bool = False) -> DataFrame:
    """Cumulative successes, success rate and rows at every ``step``-th attempt of each run
    (and at each run's last attempt with ``include_last``)."""
    a = clean_attempts(attempts)
    ok = F.col("st") == "sucesso"
    totals = running_totals(a, ["run_id"], "seq",
                            {"sucessos": F.when(ok, 1).otherwise(0),
                             "linhas": F.when(ok, F.col("rows"))})
    keep = F.col("n") % step == 0
    if include_last:
        last = a.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("_total"))
        totals = totals.join(last, "run_id")
        keep = keep | (F.col("n") == F.col("_total"))
    at = totals.where(keep)
    return at.select("run_id", "n", F.col("sucessos").cast("long"),
                     (F.col("sucessos") * 100.0 / F.col("n")).alias("taxa"),
                     F.col("linhas").cast("long"), F.col("file").alias("ultimo_arquivo"))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns, nulls equal."""
    return df.dropDuplicates()
