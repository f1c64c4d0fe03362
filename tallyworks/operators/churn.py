"""Model-based and rule-based customer churn risk scoring."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import as_column, quoted, sql
from tallyworks.operators.ordering import with_running_totals
from tallyworks.operators.skew import ensure_parallelism
from tallyworks.session import run_concurrently
from tallyworks.sources.workspace import materialize, resolve_output_folder

_HASH_BUCKETS_PER_VALUE = 64
_MAX_HASH_BUCKETS = 2**22
_RIDGE_PENALTY = 0.01

# Each threshold exceeded adds one risk point: days since the last order, and support ticket count.
INACTIVE_DAY_THRESHOLDS = (30, 90)
TICKET_THRESHOLDS = (2, 5)


def _with_features(
    customers: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Build feature vectors and return ``customer_id, churn, features``.

    Features don't depend on the label, so all folds can share them. Numeric columns are log-scaled
    to reduce the effect of outliers, and nulls are imputed with the mean. Every categorical value,
    however rare, is hashed to an indicator feature, with enough buckets to make collisions rare.
    """
    log_exprs = sql(
        *(
            f"signum({quoted(name)}) * log1p(abs({quoted(name)}))"
            for name in numeric_cols
        )
    )
    cardinality_expr = sum(
        (F.approx_count_distinct(as_column(name)) for name in categorical_cols),
        F.lit(1),
    )
    cardinality, *means = customers.agg(
        cardinality_expr, *map(F.avg, log_exprs)
    ).first()
    imputed_cols = {
        f"_{i}": F.nvl(expr, F.lit(means[i] or 0.0)) for i, expr in enumerate(log_exprs)
    }
    df = ensure_parallelism(customers, "customer_id").withColumns(imputed_cols)
    feature_cols = list(imputed_cols)
    if categorical_cols:
        hasher = FeatureHasher(
            numFeatures=min(_HASH_BUCKETS_PER_VALUE * cardinality, _MAX_HASH_BUCKETS),
            inputCols=list(categorical_cols),
            categoricalCols=list(categorical_cols),
            outputCol="_flags",
        )
        df = hasher.transform(df)
        feature_cols = [*feature_cols, "_flags"]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(df)
    return assembled_df.select("customer_id", "churn", "features")


def _fit_and_score(
    holdout_df: DataFrame, train_df: DataFrame, classes: set[int], default_label: int
) -> DataFrame:
    score = F.lit(float(max(classes, default=default_label)))
    if len(classes) == 2:
        estimator = LogisticRegression(
            labelCol="churn", regParam=_RIDGE_PENALTY, tol=1e-4
        )
        # Save and reload: a newly fitted model references the session, which can break task
        # serialization.
        model_path = resolve_output_folder(holdout_df.sparkSession, "churn_model")
        estimator.fit(train_df).save(model_path)
        holdout_df = LogisticRegressionModel.load(model_path).transform(holdout_df)
        score = vector_to_array("probability")[1]
    return holdout_df.select("customer_id", "churn", score.alias("churn_probability"))


def predict_churn(
    customers: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    num_folds: int = 3,
) -> DataFrame:
    """Return ``customer_id, churn, churn_probability`` for every customer, labelled or not.

    Predictions are out-of-fold to avoid label leakage: customers are assigned to folds by a hash
    of their ID, and each fold is scored by a logistic regression trained on the others. If the
    training rows contain only one class, their churn rate is used as the score.
    """
    features_df = _with_features(customers, numeric_cols, categorical_cols)
    df = materialize(
        features_df.withColumn("fold", F.pmod(F.xxhash64("customer_id"), num_folds))
    )
    labelled_df = df.filter("churn IS NOT NULL")
    fold_labels = labelled_df.select("fold", "churn").distinct().collect()
    default_label = int({label for _, label in fold_labels} == {1})

    def score_fold(fold: int) -> DataFrame:
        classes = {label for fold_id, label in fold_labels if fold_id != fold}
        is_holdout = F.col("fold") == fold
        return _fit_and_score(
            df.filter(is_holdout),
            labelled_df.filter(~is_holdout),
            classes,
            default_label,
        )

    scored_folds = run_concurrently(
        df.sparkSession, *(partial(score_fold, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.union, scored_folds)


def evaluate_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of ranking and calibration metrics for labelled ``predict_churn`` output.

    ROC AUC is exact: only pairs with identical scores count as ties and receive half credit.
    """
    counts_df = materialize(
        predictions.filter("churn IS NOT NULL")
        .groupBy("churn_probability")
        .agg(
            *sql(
                "double(count_if(churn = 1)) AS lost",
                "double(count_if(churn = 0)) AS kept",
            )
        )
    )
    concordant_pairs = "sum(lost * (kept_so_far - kept / 2))"
    return with_running_totals(
        counts_df, {"kept_so_far": "kept"}, "churn_probability"
    ).selectExpr(
        "bigint(coalesce(sum(lost + kept), 0)) AS labelled_customers",
        "try_divide(sum(lost), labelled_customers) AS churn_rate",
        "try_divide(sum(churn_probability * (lost + kept)), sum(lost + kept)) AS mean_probability",
        f"try_divide({concordant_pairs}, sum(lost) * sum(kept)) AS held_out_area_under_roc",
    )


def churn_risk_classes(summary: DataFrame) -> DataFrame:
    """Add ``risk_points`` (0-4) and ``churn_risk`` to ``features.build_customer_summary`` output.

    Four points is ``high``, which requires both long inactivity and many tickets; two or three is
    ``medium``. Customers with no recorded purchase get both inactivity points, and a null ticket
    count is treated as zero.
    """
    points = [
        f"int((days_since_last_purchase > {days}) IS NOT FALSE)"
        for days in INACTIVE_DAY_THRESHOLDS
    ]
    points += [
        f"int((support_tickets > {tickets}) IS TRUE)" for tickets in TICKET_THRESHOLDS
    ]
    return summary.selectExpr(
        "*",
        f"{' + '.join(points)} AS risk_points",
        """CASE WHEN risk_points = 4 THEN 'high' WHEN risk_points >= 2 THEN 'medium'
                ELSE 'low' END AS churn_risk""",
    )
