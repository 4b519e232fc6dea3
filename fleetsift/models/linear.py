"""L2-regularized (ridge) linear models over categorical features, trained with MLlib."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsift.storage.folders import materialize

# Feature hashing fixes the model size regardless of cardinality and handles unseen categories.
NUM_HASHED_FEATURES = 1 << 15
MAX_ITERATIONS = 30

# Round predictions to this many decimals, well above floating-point noise from summation order.
DECIMALS = 4


def hostname_features(hostname: Column) -> dict[str, Column]:
    """Extract the first two tokens of a hostname, which by convention are its unit and role."""
    tokens = F.split(F.lower(F.trim(hostname)), r"[-_. ]+")
    return {"host_unit": F.get(tokens, 0), "host_role": F.get(tokens, 1)}


def fit_predict(
    train_df: DataFrame,
    predict_df: DataFrame,
    features: Mapping[str, Column],
    *,
    binary: bool,
    penalty: float,
    default: float,
) -> DataFrame:
    """Fit a model to ``label`` in ``train_df`` and add a ``prediction`` column to ``predict_df``.

    Rows with identical features are aggregated into one weighted example, so each optimizer
    iteration scans the distinct combinations rather than the full log.

    Args:
        binary: Whether labels are 0 or 1, in which case the prediction is a probability.
        penalty: L2 regularization strength. It acts as a fixed-strength prior, shrinking the
            coefficients of rare categories toward zero with little effect on frequent ones.
        default: The prediction to use if there is no training data.
    """
    string_features = {
        f"_{name}": value.cast("string") for name, value in features.items()
    }
    grouped = train_df.withColumns(string_features).groupBy(
        *string_features, *(["label"] if binary else [])
    )
    aggregated = grouped.agg(F.avg("label").alias("mean"), F.count("*").alias("weight"))
    examples = materialize(aggregated, "examples")
    n_rows, min_label, max_label = examples.agg(
        F.sum("weight"), F.min("mean"), F.max("mean")
    ).first()
    if min_label == max_label:
        return predict_df.withColumn(
            "prediction", F.lit(min_label if n_rows else default)
        )

    hasher = FeatureHasher(
        inputCols=list(string_features),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    estimator = (LogisticRegression if binary else LinearRegression)(
        labelCol="mean",
        weightCol="weight",
        regParam=penalty / n_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(predict_df.withColumns(string_features)))
    prediction = (
        vector_to_array(F.col("probability"))[1] if binary else F.col("prediction")
    )
    return scored.select(
        *predict_df.columns, F.round(prediction, DECIMALS).alias("prediction")
    )
