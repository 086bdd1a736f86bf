"""Feature statistics to review before training: missing values, correlations and ROC AUC."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.numbers import is_finite
from skytally.operators.catalogue import Catalogue
from skytally.operators.order_statistics import BucketedFeatures
from skytally.operators.roc import auc_from_counts, class_counts

# Sentinel value for a failed measurement.
FAILED_MEASUREMENT = -9999.0


def profile_by_class(catalogue: Catalogue) -> DataFrame:
    """Profile missing values, failed measurements and summary statistics per class and feature.

    Rows in neither class are profiled as ``other``. Summary statistics include failed
    measurements, because training would see them too.
    """
    label = F.col(catalogue.label)
    value = F.col("value")
    class_name = F.when(label.isin(*catalogue.classes), label).otherwise("other")
    finite_value = F.when(is_finite("value"), value)
    profile = (
        catalogue.feature_values(class_name.alias("class_name"))
        .groupBy("class_name", "feature_no")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            (F.count(value) - F.count(finite_value)).alias("n_not_finite"),
            F.count(finite_value).alias("n_finite"),
            F.count_if(value == FAILED_MEASUREMENT).alias("n_failed"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            (
                F.stddev_samp(finite_value) * _is_non_constant(finite_value).cast("int")
            ).alias("std_dev"),
        )
    )
    return _with_feature_names(profile, catalogue)


def correlations(catalogue: Catalogue) -> DataFrame:
    """Compute the Pearson correlation of every feature pair in one pass; null where undefined.

    Only complete rows with no failed measurements are used, since the sentinel value would
    dominate the result.
    """
    features = catalogue.features
    has_failure = F.array_contains(F.array(*features), FAILED_MEASUREMENT)
    valid_catalogue = catalogue.where(catalogue.is_complete & ~has_failure)
    # One group per row of the covariance matrix keeps the aggregate narrow enough for codegen.
    covariances = ", ".join(f"covar_pop(value, `{name}`)" for name in features)
    matrix = (
        _with_placeholder_rows(valid_catalogue.feature_values(*features), catalogue)
        .groupBy(F.col("feature_no").alias("a"))
        .agg(
            F.count("value").alias("n"),
            _is_non_constant(F.col("value")).alias("varies"),
            F.expr(f"array({covariances}) AS covariances"),
        )
        .select(
            "a", "n", "varies", F.posexplode("covariances").alias("b", "covariance")
        )
    )
    std_dev = F.max(F.when(F.expr("a = b AND varies"), F.sqrt("covariance")))
    std_dev_product = std_dev.over(Window.partitionBy("a")) * std_dev.over(
        Window.partitionBy("b")
    )
    return (
        matrix.withColumn("correlation", F.try_divide("covariance", std_dev_product))
        .where(F.col("a") < F.col("b"))
        .select(
            catalogue.feature_name("a").alias("feature_a"),
            catalogue.feature_name("b").alias("feature_b"),
            "n",
            "correlation",
        )
    )


def single_feature_auc(catalogue: Catalogue) -> DataFrame:
    """Compute the exact ROC AUC of each individual feature over the usable rows."""
    values = _with_placeholder_rows(
        BucketedFeatures.of(catalogue.usable()).values, catalogue
    )
    value_counts = values.groupBy("feature_no", "bucket", "value").agg(*class_counts())
    return _with_feature_names(auc_from_counts(value_counts, ["feature_no"]), catalogue)


def _is_non_constant(value: Column) -> Column:
    """Check that min < max, since rounding can give a constant feature a tiny nonzero variance."""
    return F.min(value) < F.max(value)


def _with_placeholder_rows(values: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add a null row per feature to keep it in the report without affecting its aggregates."""
    indices = values.sparkSession.range(len(catalogue.features), numPartitions=1)
    return values.unionByName(
        indices.selectExpr("int(id) AS feature_no"), allowMissingColumns=True
    )


def _with_feature_names(df: DataFrame, catalogue: Catalogue) -> DataFrame:
    with_names = df.withColumn("feature_no", catalogue.feature_name())
    return with_names.withColumnRenamed("feature_no", "feature")
