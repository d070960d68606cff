"""Models that predict an attempt's failure probability and duration before it starts.

Both models have two parts. A Spark ML regression learns the global effects of task type, queue,
retries and input size. Per-workflow and per-task offsets are then fitted to the residuals.
The number of offsets grows with the number of tasks, so they are stored as lookup tables rather than coefficients.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, ln, percentile_approx

from tallyard import period
from tallyard.functions.times import timestamp_literal
from tallyard.plans.runs.attempts import TASK_KEY, WORK_KIND, duration_micros
from tallyard.sources.files import write_table
from tallyard.sources.folders import output_folder, stage
from tallyard.sources.tables import read_table

_FEATURES = {
    "queue": "coalesce(queue_name, 'default')",
    "try_no": "CAST(least(attempt, 4) AS STRING)",
    "log_megabytes": "CASE WHEN input_bytes >= 0 THEN ln((input_bytes + 1e3) / 1e6) ELSE 0D END",
    "size_unknown": "input_bytes IS NULL OR input_bytes < 0",
}
_HASH_BUCKETS = 4096
_REG_PARAM = 0.001
# Scores (natural-log scale) are clipped to +/- this limit so that predictions stay finite.
_SCORE_LIMIT = 30.0

_log = logging.getLogger(__name__)


def _with_features(attempts: DataFrame) -> DataFrame:
    return attempts.selectExpr(
        "*", WORK_KIND, *[f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    )


def _clip_score(score: Column) -> Column:
    return greatest(least(score, lit(_SCORE_LIMIT)), lit(-_SCORE_LIMIT))


def _is_failure_classifier(regression: PipelineModel) -> bool:
    return isinstance(regression.stages[-1], LogisticRegressionModel)


def _with_global_scores(regression: PipelineModel, attempts: DataFrame) -> DataFrame:
    """Add the global regression's `score`: the log-odds of failure or the log of the duration in seconds."""
    predictions = regression.transform(_with_features(attempts))
    score = (
        vector_to_array(col("rawPrediction"))[1]
        if _is_failure_classifier(regression)
        else col("prediction")
    )
    return predictions.select(*attempts.columns, _clip_score(score).alias("score"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class AttemptModel:
    """A trained model consisting of a global regression and the workflow and task offset tables."""

    regression: PipelineModel
    workflow_offsets: DataFrame
    task_offsets: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AttemptModel":
        """Load the model that a training job saved at `path`."""
        offsets = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("workflow_offsets", "task_offsets")
        )
        return cls(PipelineModel.load(f"{path}/regression"), *offsets)

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Add `p_fail` or `predicted_seconds`, depending on the model type. Offsets default to 0 for unseen IDs."""
        score = _clip_score(
            F.expr("score + zeroifnull(workflow_offset) + zeroifnull(task_offset)")
        )
        if _is_failure_classifier(self.regression):
            prediction = _sigmoid(score).alias("p_fail")
        else:
            prediction = exp(score).alias("predicted_seconds")
        return (
            _with_global_scores(self.regression, attempts)
            .join(self.workflow_offsets, "workflow_id", "left")
            .join(self.task_offsets, TASK_KEY, "left")
            .select(*attempts.columns, prediction)
        )


def _train(
    train_df: DataFrame,
    estimator: Estimator,
    mean: Column,
    variance: Column,
    shrinkage: float,
    path: str,
) -> AttemptModel:
    """Fit a model to `label` and save it. `mean` and `variance` describe the label conditional on `score`.

    Each offset is one Newton step on its group's residuals. `shrinkage` regularizes it toward 0 for small groups.
    """
    if train_df.isEmpty():
        _log.warning(
            "There are no earlier attempts to learn from, so all attempts get the same prediction."
        )
        uniform_prior = train_df.sparkSession.range(2).selectExpr("DOUBLE(id) AS label")
        train_df = train_df.unionByName(uniform_prior, allowMissingColumns=True)
    hasher = FeatureHasher(
        inputCols=["work_kind", *_FEATURES],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    regression = Pipeline(stages=[hasher, estimator]).fit(_with_features(train_df))
    regression.write().overwrite().save(f"{path}/regression")

    scores_by_task = _with_global_scores(regression, train_df).groupBy(*TASK_KEY)
    residuals = stage(
        scores_by_task.agg(
            F.sum(col("label") - mean).alias("error"), F.sum(variance).alias("weight")
        )
    )
    workflow_step = (F.sum("error") / (F.sum("weight") + shrinkage)).alias(
        "workflow_offset"
    )
    workflow_offsets = write_table(
        residuals.groupBy("workflow_id").agg(workflow_step), f"{path}/workflow_offsets"
    )
    task_step = F.expr("error - weight * workflow_offset") / (col("weight") + shrinkage)
    task_offsets = residuals.join(workflow_offsets, "workflow_id").select(
        *TASK_KEY, task_step.alias("task_offset")
    )
    return AttemptModel(
        regression, workflow_offsets, write_table(task_offsets, f"{path}/task_offsets")
    )


def _split_by_time(
    attempts: DataFrame, score_from: date
) -> tuple[DataFrame, DataFrame]:
    is_train = col("run_ts") < timestamp_literal(score_from)
    return attempts.filter(is_train), attempts.filter(~is_train)


def task_failure_model(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    score_from: date = period.LAST_WEEK_START,
) -> DataFrame:
    """Train a failure classifier on runs before `score_from` and score finished attempts from that date onward.

    Writes `model`, `scores` and `quality`, which contains the ROC AUC and the Brier score.
    """
    output_path = output_folder(spark, output_dir)
    finished = read_table(spark, tables_dir, "task_runs").filter(
        "run_state IN ('success', 'failed')"
    )
    train_df, test_df = _split_by_time(
        finished.withColumn("label", F.expr("DOUBLE(run_state = 'failed')")), score_from
    )
    p_fail = _sigmoid(col("score"))
    estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
    model = _train(
        train_df,
        estimator,
        p_fail,
        p_fail * (1 - p_fail),
        shrinkage=8.0,
        path=f"{output_path}/model",
    )

    predictions = model.predict(test_df).selectExpr(
        "job_id", "label = 1 AS failed", "p_fail"
    )
    scores = write_table(predictions, f"{output_path}/scores")
    labeled_scores = scores.withColumn("label", F.expr("DOUBLE(failed)"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail").evaluate(
        labeled_scores
    )
    metrics = labeled_scores.selectExpr(
        "count(*) AS n_scored", "avg(pow(p_fail - label, 2)) AS brier_score"
    )
    write_table(metrics.withColumn("roc_auc", lit(auc)), f"{output_path}/quality")
    return scores


def task_duration_model(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    score_from: date = period.LAST_WEEK_START,
) -> DataFrame:
    """Train a duration model on runs before `score_from` and score successful attempts from that date onward.

    Writes `model`, `scores` and `quality`, which compares the model's mean absolute log error with a
    baseline that always predicts the training median.
    """
    output_path = output_folder(spark, output_dir)
    successes = read_table(spark, tables_dir, "task_runs").filter(
        "run_state = 'success' AND ended_at > started_at"
    )
    labeled = successes.withColumn(
        "actual_seconds", duration_micros() / 1e6
    ).withColumn("label", ln("actual_seconds"))
    train_df, test_df = _split_by_time(labeled, score_from)
    estimator = LinearRegression(regParam=_REG_PARAM, solver="l-bfgs", tol=1e-4)
    model = _train(
        train_df,
        estimator,
        col("score"),
        lit(1.0),
        shrinkage=4.0,
        path=f"{output_path}/model",
    )

    predictions = model.predict(test_df).select(
        "job_id", "actual_seconds", "predicted_seconds"
    )
    scores = write_table(predictions, f"{output_path}/scores")
    train_median = train_df.agg(percentile_approx("actual_seconds", 0.5)).scalar()
    metrics = scores.withColumn("median", train_median).selectExpr(
        "count(*) AS n_scored",
        "avg(abs(ln(predicted_seconds / actual_seconds))) AS model_error",
        "avg(abs(ln(median / actual_seconds))) AS median_error",
    )
    write_table(metrics, f"{output_path}/quality")
    return scores


def predict_attempts(
    spark: SparkSession, model_dir: str, attempts_dir: str
) -> DataFrame:
    """Apply a saved failure or duration `model` to a Parquet directory of attempts that have not started yet."""
    return AttemptModel.load(spark, model_dir).predict(spark.read.parquet(attempts_dir))
