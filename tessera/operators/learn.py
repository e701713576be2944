"""Learning from the result history: value anomalies and failure prediction.

Both models are fitted with Spark: per-case robust statistics are
aggregations (``percentile_approx`` keeps a mergeable summary per partition,
so a case with very many results is not gathered into one task), and the
failure model is an MLlib logistic regression trained on features built with
the bucketed running windows of :mod:`tessera.operators.sequences`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.outcomes import KO, OK
from tessera.functions.times import EPOCH, micros_between
from tessera.operators.history import registry_view, runs
from tessera.operators.sequences import sequence_context
from tessera.session import ensure_rdd_checkpoint_dir, new_run_dir, written

MAD_TO_SIGMA = 1.4826
ANOMALY_THRESHOLD = 3.5


# --------------------------------------------------------------------------
# Value anomalies
# --------------------------------------------------------------------------

def value_anomalies(history: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Flag judged runs whose value departs from the case's usual values.

    The usual value of a case is the median of its judged (OK or KO),
    finite values and the spread is the median absolute deviation scaled to
    a standard deviation (the standard deviation when the MAD is 0).  A run
    is anomalous when ``|value - median| / spread`` exceeds ``threshold``, or
    when the spread is 0 and the value differs from the median.  ``n_values``
    tells how many values that rests on.
    """
    r = runs(history).where(F.col("status").isin(OK, KO) & F.col("value").isNotNull() & ~F.isnan("value"))
    center = written(r.groupBy("case_id").agg(F.percentile_approx("value", 0.5, 10000).alias("median"),
                                              F.stddev_pop("value").alias("sd"), F.count(F.lit(1)).alias("n_values")), "usual-values")
    absdev = F.abs(F.col("value") - F.col("median"))
    # Partitioned anew, so that a busy case is split where it is joined and shrinks before it is gathered.
    mad = (r.join(center, "case_id").select("case_id", "executed_at", absdev.alias("absdev")).repartition("case_id", "executed_at")
           .groupBy("case_id").agg(F.percentile_approx("absdev", 0.5, 10000).alias("mad")))
    scored = r.join(written(center.join(mad, "case_id"), "usual-spreads"), "case_id").withColumn("absdev", absdev)
    spread = F.when(F.col("mad") > 0, F.col("mad") * MAD_TO_SIGMA).otherwise(F.col("sd"))
    score = F.when(spread > 0, F.col("absdev") / spread).when(F.col("absdev") > 0, F.lit(float("inf"))) \
        .otherwise(F.lit(0.0))
    return scored.select(
        "case_id", "executed_at", "value", "status", F.col("median").alias("expected"),
        spread.alias("spread"), score.alias("score"), F.col("n_values").cast("bigint"),
        (score > threshold).alias("is_anomaly"))


# --------------------------------------------------------------------------
# Failure prediction
# --------------------------------------------------------------------------

FEATURES = ["prev_ko", "prev_fail_rate", "n_prev", "bound_width", "weight"]


def failure_features(history: DataFrame, test_cases: DataFrame) -> DataFrame:
    """One row per judged run with features from the case's earlier runs and its registry row.

    ``label`` is 1.0 when the run failed (KO).  Features: whether the
    previous judged run failed, the failure rate and count of earlier judged
    runs, the width of the case's bounds, its weight and its kind.
    """
    r = runs(history).where(F.col("status").isin(OK, KO))
    r = r.withColumn("is_ko", (F.col("status") == KO).cast("int")).withColumn("one", F.lit(1))
    r = sequence_context(r, "case_id", "executed_at", prev=["status"], sums=["is_ko", "one"], exclusive_sums=True)
    reg = registry_view(test_cases).select("case_id", "kind", "weight", "low", "high")
    j = r.join(reg, "case_id", "left")
    return j.select(
        "case_id", "executed_at",
        F.col("is_ko").cast("double").alias("label"),
        (F.col("prev_status") == KO).cast("double").alias("prev_ko"),
        F.when(F.col("cum_one") > 0, F.col("cum_is_ko") / F.col("cum_one")).otherwise(0.0).alias("prev_fail_rate"),
        F.col("cum_one").cast("double").alias("n_prev"),
        F.coalesce(F.col("high") - F.col("low"), F.lit(0.0)).alias("bound_width"),
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight"),
        F.coalesce(F.col("kind"), F.lit("UNKNOWN")).alias("kind"),
    ).na.fill(0.0, subset=["prev_ko"])


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="kind", outputCol="kind_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["kind_ix"], outputCols=["kind_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=FEATURES + ["kind_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_failure_model(features: DataFrame):
    """Fit the failure model (an MLlib pipeline) on labelled feature rows.

    The model is saved and loaded again.  A fresh one holds a summary of its
    training, which can't be sent to tasks once the session has observed a
    DataFrame (``DataFrame.observe``); a loaded one has none.
    """
    path = new_run_dir(features.sparkSession, "failure-model")
    _pipeline().fit(features).save(path)
    return PipelineModel.load(path)


def evaluate_failure_model(features: DataFrame, split_quantile: float = 0.8) -> dict:
    """Train on the earliest runs, test on the latest.

    Returns held-out AUC, accuracy, Brier score (mean squared error of the
    predicted probability), the failure base rate and the test size.
    """
    ts = micros_between(F.lit(EPOCH).cast("timestamp_ntz"), F.col("executed_at"))
    cut = features.select(F.percentile_approx(ts, split_quantile, 10000)).first()[0]
    train, test = features.where(ts <= cut), features.where(ts > cut)
    model = fit_failure_model(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    p = vector_to_array("probability")[1]
    stats = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                       F.avg((p - F.col("label")) * (p - F.col("label"))).alias("brier"),
                       F.avg("label").alias("base_rate"), F.count(F.lit(1)).alias("n_test")).first()
    return {"auc": auc, "accuracy": stats["accuracy"], "brier": stats["brier"], "base_rate": stats["base_rate"],
            "n_test": stats["n_test"]}


def predict_next_failure(history: DataFrame, test_cases: DataFrame) -> DataFrame:
    """Probability that each case fails at its next run.

    The model is trained on every judged run; each case is then scored with
    features describing all of its judged runs so far.
    """
    # Every pipeline stage scans the features; compute them once.
    ensure_rdd_checkpoint_dir(history.sparkSession)
    feats = failure_features(history, test_cases).checkpoint(eager=True)
    model = fit_failure_model(feats)
    r = runs(history).where(F.col("status").isin(OK, KO))
    per_case = (r.groupBy("case_id")
                .agg(F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("status") == KO).alias("n_ko"),
                     F.max_by("status", "executed_at").alias("last_status"),
                     F.max("executed_at").alias("last_executed_at")))
    reg = registry_view(test_cases).select("case_id", "kind", "weight", "low", "high")
    cur = per_case.join(reg, "case_id", "left").select(
        "case_id", "n_runs", "n_ko", "last_status", "last_executed_at",
        (F.col("last_status") == KO).cast("double").alias("prev_ko"),
        (F.col("n_ko") / F.col("n_runs")).alias("prev_fail_rate"),
        F.col("n_runs").cast("double").alias("n_prev"),
        F.coalesce(F.col("high") - F.col("low"), F.lit(0.0)).alias("bound_width"),
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight"),
        F.coalesce(F.col("kind"), F.lit("UNKNOWN")).alias("kind"))
    scored = model.transform(cur)
    p = vector_to_array("probability")[1]
    return scored.select("case_id", F.col("n_runs").cast("bigint"), "prev_fail_rate", "last_status",
                         "last_executed_at", p.alias("p_fail"), (p >= 0.5).alias("predicted_fail"))
