"""A labelled table of numeric features, with filters for the rows a model can use."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.numbers import is_finite

GALAXY = "galaxy"
STAR = "star"
# Columns of these types become features. BIGINT is excluded because it usually holds identifiers.
FEATURE_TYPES = ("int", "double")


@dataclass(frozen=True)
class Catalogue:
    """A DataFrame with its feature, key and label columns. ``classes[1]`` is the positive class."""

    rows: DataFrame
    features: tuple[str, ...]
    key: str = "object_id"
    label: str = "type"
    classes: tuple[str, str] = (GALAXY, STAR)

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str = "object_id",
        label: str = "type",
        classes: tuple[str, str] = (GALAXY, STAR),
    ) -> Self:
        """Use the INT and DOUBLE columns, except key and label, as features in schema order."""
        missing = [name for name in (key, label) if name not in df.columns]
        if missing:
            raise ValueError(
                f"the catalogue lacks the columns {missing}; it has {df.columns}"
            )
        features = tuple(
            name
            for name, dtype in df.dtypes
            if dtype in FEATURE_TYPES and name not in (key, label)
        )
        if not features:
            raise ValueError(
                f"no INT or DOUBLE column to use as a feature in {df.dtypes}"
            )
        return cls(df, features, key, label, classes)

    @property
    def is_complete(self) -> Column:
        """True if no feature is null, NaN or infinite."""
        return is_finite(*self.features)

    @property
    def is_usable(self) -> Column:
        """True if the row is complete and its label exactly matches either class. Never null."""
        label = F.col(self.label)
        return label.isNotNull() & label.isin(*self.classes) & self.is_complete

    @property
    def is_positive(self) -> Column:
        """True if the label is the positive class."""
        return F.col(self.label) == self.classes[1]

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy of the catalogue with its rows replaced by ``df``."""
        return replace(self, rows=df)

    def where(self, condition: Column) -> Self:
        """Filter the catalogue by ``condition``."""
        return self.with_rows(self.rows.where(condition))

    def usable(self) -> Self:
        """Filter the catalogue to rows that can be used to train or test a model."""
        return self.where(self.is_usable)

    def feature_name(self, index_col: str = "feature_no") -> Column:
        """Look up the feature name for the zero-based index in ``index_col``."""
        return F.lit(list(self.features))[F.col(index_col)]

    def name_classes(self, report: DataFrame) -> DataFrame:
        """Replace "negative" and "positive" in a report's column names with the class names."""
        negative, positive = self.classes
        names = (name.replace("negative", negative) for name in report.columns)
        return report.toDF(*[name.replace("positive", positive) for name in names])

    def feature_values(self, *keep_cols: Column | str) -> DataFrame:
        """Unpivot the features to long format: ``keep_cols``, ``feature_no`` and ``value``."""
        return self.rows.select(
            *keep_cols,
            F.posexplode(F.array(*self.features)).alias("feature_no", "value"),
        )


def assemble_features(catalogue: Catalogue) -> DataFrame:
    """Assemble each row's features into an array, or null if any is null, NaN or infinite.

    ``n_bad`` counts the invalid features and ``first_bad`` names the first one.
    """
    invalid_features = F.array(
        *[F.when(~is_finite(name), name) for name in catalogue.features]
    )
    values = F.array(*catalogue.features).cast("array<double>")
    validated = catalogue.rows.select(
        catalogue.key,
        values.alias("values"),
        F.array_compact(invalid_features).alias("bad"),
    )
    return validated.select(
        catalogue.key,
        F.when(F.size("bad") == 0, F.col("values")).alias("features"),
        F.size("bad").alias("n_bad"),
        F.get("bad", 0).alias("first_bad"),
    )
