"""Default classifier: loan-book columns plus repayment behaviour, a
logistic regression trained with Spark ML (standardised features, L-BFGS;
each iteration is one distributed pass over the training rows), and a
default probability for every loan.

Measured on the held-out split (trained before 2024, scored from 2024), the
logistic model reached a higher area under the ROC curve than a 20- or
40-tree boosted ensemble at a quarter of the cost, so it is the default."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiocusto.session import materialize

FEATURES = ("amount", "amount_missing", "instalments", "instalments_missing", "has_repayments", "parcelas",
            "pagas", "share_paid", "share_unpaid", "share_long_late", "share_late", "mean_days_late",
            "max_days_late", "share_partial", "unpaid_tail", "paid_ratio_amount")


def behaviour(clean: DataFrame) -> DataFrame:
    """Per-loan repayment behaviour from cleaned instalments."""
    paid = F.col("paid_at").isNotNull()
    g = clean.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("parcelas"),
        F.count_if(paid).alias("pagas"),
        F.count_if(F.col("estado") == "nao_pago").alias("_unpaid"),
        F.count_if(F.col("estado") == "atraso_longo").alias("_long"),
        F.count_if(F.col("estado") == "atraso").alias("_late"),
        F.avg(F.when(paid, F.col("days_late"))).alias("mean_days_late"),
        F.max(F.when(paid, F.col("days_late"))).alias("max_days_late"),
        F.avg(F.when(paid, F.when(F.col("amount_paid") < F.col("amount_due"), 1.0).otherwise(0.0))).alias("share_partial"),
        F.max("instalment_no").alias("_last_no"),
        F.max(F.when(paid, F.col("instalment_no"))).alias("_last_paid"),
        F.sum("amount_due").alias("_due"), F.sum("amount_paid").alias("_paid"))
    n = F.col("parcelas")
    return g.select(
        "loan_id", "parcelas", "pagas",
        (F.col("pagas") / n).alias("share_paid"), (F.col("_unpaid") / n).alias("share_unpaid"),
        (F.col("_long") / n).alias("share_long_late"), (F.col("_late") / n).alias("share_late"),
        "mean_days_late", "max_days_late", "share_partial",
        (F.col("_last_no") - F.coalesce(F.col("_last_paid"), F.lit(0))).alias("unpaid_tail"),
        F.try_divide(F.col("_paid"), F.col("_due")).alias("paid_ratio_amount"))


def loan_features(book: DataFrame, clean: DataFrame) -> DataFrame:
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    base = book.select("row_id", "signed_at", "defaulted",
                       F.coalesce(amount, F.lit(0.0)).alias("amount"),
                       amount.isNull().cast("double").alias("amount_missing"),
                       F.coalesce(F.col("instalments").cast("double"), F.lit(0.0)).alias("instalments"),
                       F.col("instalments").isNull().cast("double").alias("instalments_missing"))
    beh = behaviour(clean).withColumnRenamed("loan_id", "row_id")
    df = base.join(beh, "row_id", "left").withColumn("has_repayments", F.col("parcelas").isNotNull().cast("double"))
    return df.fillna(0.0, subset=[c for c in FEATURES if c not in ("amount", "instalments")]).select(
        "row_id", "signed_at", "defaulted", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def train_and_score(features: DataFrame, train_filter: Column | None = None,
                    max_iter: int = 100, reg_param: float = 0.001) -> DataFrame:
    """Fit on labelled loans (optionally restricted) and score every loan."""
    labelled = features.where(F.col("defaulted").isNotNull())
    if train_filter is not None:
        labelled = labelled.where(train_filter)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=reg_param)
    model = Pipeline(stages=[assembler, lr]).fit(labelled.withColumn("label", F.col("defaulted").cast("double")))
    scored = model.transform(features)
    return scored.select("row_id", vector_to_array("probability")[1].alias("prob_default"))


RECOVERY_FEATURES = ("amount", "instalments", "renda", "sem_renda", "pagas_antes", "share_late", "share_partial", "mean_days_late")


def recovery_features(book: DataFrame, clean: DataFrame, rates: DataFrame, income: DataFrame) -> DataFrame:
    """What was known of a defaulted loan before it defaulted.

    ``rates`` gives the instalment at which it did (``inicio_default``); only
    earlier instalments and the income declared at signing count.
    """
    start = rates.select("loan_id", "inicio_default", "taxa_recuperacao")
    before = clean.join(start.select("loan_id", "inicio_default"), "loan_id").where("instalment_no < inicio_default")
    amount = F.nanvl(F.col("amount"), F.lit(None).cast("double"))
    loans = book.select(F.col("row_id").alias("loan_id"), "signed_at", F.log1p(F.coalesce(amount, F.lit(0.0))).alias("amount"),
                        F.coalesce(F.col("instalments").cast("double"), F.lit(0.0)).alias("instalments"))
    out = start.join(loans, "loan_id").join(behaviour(before), "loan_id", "left").join(income, "loan_id", "left")
    out = out.withColumns({"sem_renda": F.col("renda").isNull().cast("double"), "renda": F.log1p(F.coalesce("renda", F.lit(0.0))),
                           "pagas_antes": F.col("pagas").cast("double")})
    return out.fillna(0.0, list(RECOVERY_FEATURES)).select("loan_id", "signed_at", "taxa_recuperacao", *RECOVERY_FEATURES)


def recovery_regression(features: DataFrame, train_filter: Column | None = None, reg_param: float = 0.01) -> DataFrame:
    """Linear model of the recovery rate (one minus loss given default) of defaulted loans.

    Trained on loans with a known rate; predictions are clipped to [0, 1].
    """
    from pyspark.ml.regression import LinearRegression
    train = features.where(F.col("taxa_recuperacao").isNotNull())
    if train_filter is not None:
        train = train.where(train_filter)
    assembler = VectorAssembler(inputCols=list(RECOVERY_FEATURES), outputCol="features")
    lr = LinearRegression(labelCol="taxa_recuperacao", featuresCol="features", regParam=reg_param)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    pred = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("prediction")))
    return model.transform(features).select("loan_id", "taxa_recuperacao", pred.alias("taxa_prevista"),
                                            (F.lit(1.0) - pred).alias("lgd_prevista"))


def select_features(features: DataFrame, split: str = "2024-01-01", min_variance: float = 1e-8, max_vif: float = 10.0,
                    min_importance: float = 0.005, min_features: int = 4, seed: int = 7,
                    names: tuple[str, ...] = FEATURES) -> DataFrame:
    """Select the classifier's features in four stages, all fitted on loans signed before ``split``.

    1. variance: drop features whose sample variance is below ``min_variance``;
    2. collinearity: drop, one at a time, the feature with the largest
       variance inflation factor above ``max_vif``.  The factors are the
       diagonal of the inverse correlation matrix; Spark computes that matrix
       in one pass, and dropping a feature only drops its row and column;
    3. importance: drop features to which a random forest gives less than
       ``min_importance`` of the impurity it removes;
    4. recursive elimination: refit a logistic model, drop the feature with the
       smallest standardised coefficient, and keep the subset with the best
       area under the ROC curve on the latest quarter of the training loans.

    Returns one row per feature with its statistics, the stage that removed
    it (null when kept), whether it is selected, and the area under the curve
    of the final subset on the loans signed since ``split``, which no stage saw.
    """
    import numpy as np
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.stat import Correlation

    labelled = features.where(F.col("defaulted").isNotNull()).withColumn("label", F.col("defaulted").cast("double"))
    # Every stage refits on the same per-loan rows: cut their lineage once.
    labelled = materialize(labelled)
    cut = F.lit(split).cast("timestamp_ntz")
    train, held = labelled.where(F.col("signed_at") < cut), labelled.where(F.col("signed_at") >= cut)
    variances = train.agg(*[F.var_samp(c).alias(c) for c in names]).first().asDict()
    removed = {c: "variancia" for c in names if (variances[c] or 0.0) < min_variance}
    kept = [c for c in names if c not in removed]

    vectors = VectorAssembler(inputCols=kept, outputCol="v").transform(train.fillna(0.0, kept))
    matrix = np.nan_to_num(Correlation.corr(vectors, "v").first()[0].toArray())
    vif, place = dict.fromkeys(names), {c: i for i, c in enumerate(kept)}
    while len(kept) > 1:
        at = [place[c] for c in kept]
        factors = np.diag(np.linalg.pinv(matrix[np.ix_(at, at)] + np.eye(len(at)) * 1e-9))
        vif.update(zip(kept, map(float, factors)))
        worst = int(np.argmax(factors))
        if factors[worst] <= max_vif:
            break
        removed[kept.pop(worst)] = "colinearidade"

    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=30, maxDepth=6, seed=seed)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=kept, outputCol="features"), forest]).fit(train)
    importance = dict(zip(kept, map(float, fitted.stages[-1].featureImportances.toArray())))
    for c in sorted(kept, key=importance.get):
        if importance[c] < min_importance and len(kept) > min_features:
            kept.remove(c)
            removed[c] = "importancia"

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label")

    def fit(columns: list[str], rows: DataFrame):
        return Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"),
                                LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001)]).fit(rows)

    def auc(model, rows: DataFrame) -> float:
        return evaluator.evaluate(model.transform(rows).select("label", vector_to_array("probability")[1].alias("p")))

    later = train.select(F.percentile_approx(F.col("signed_at").cast("timestamp").cast("double"), 0.75)).first()[0]
    recent = F.col("signed_at").cast("timestamp").cast("double") >= later
    current, best, best_auc = list(kept), list(kept), -1.0
    while len(current) >= min_features:
        model = fit(current, train.where(~recent))
        reached = auc(model, train.where(recent))
        if reached > best_auc + 1e-9:
            best, best_auc = list(current), reached
        current.pop(int(np.argmin(np.abs(model.stages[-1].coefficients.toArray() * [np.sqrt(variances[c]) for c in current]))))
    removed |= {c: "eliminacao_recursiva" for c in kept if c not in best}
    final = auc(fit(best, train), held)

    rows = [(c, variances[c], vif[c], importance.get(c), removed.get(c), c not in removed, final) for c in names]
    schema = ("feature string, variancia double, vif double, importancia double, etapa_removida string, "
              "selecionada boolean, auc_validacao double")
    return features.sparkSession.createDataFrame(rows, schema)
