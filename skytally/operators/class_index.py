"""Label encoding for any number of classes, stored as a lookup table and applied with joins."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.ranking import with_running_total
from skytally.sources.tables import write_table

CLASS_INDEX = "class_index"


def count_classes(df: DataFrame, label: str) -> DataFrame:
    """Count the rows per class as ``n``, ignoring null labels."""
    return df.where(F.isnotnull(label)).groupBy(label).agg(F.count("*").alias("n"))


@dataclass(frozen=True)
class ClassIndex:
    """Maps each class name in the ``label`` column to its row count ``n`` and ``class_index``."""

    table: DataFrame
    label: str

    @classmethod
    def fit(cls, df: DataFrame, label: str, path: str) -> Self:
        """Index the classes from 0 by descending count, ties by UTF-8 bytes, and save the table."""
        ranked = with_running_total(count_classes(df, label), [F.desc("n"), label], "n")
        index = (F.col("rank") - 1).cast("int").alias(CLASS_INDEX)
        return cls(write_table(ranked.select(label, "n", index), path), label)

    def with_index(self, df: DataFrame) -> DataFrame:
        """Add the ``class_index`` for each row's label. A null or unseen label fails the job."""
        return self._translate(df, self.label, CLASS_INDEX)

    def with_name(self, df: DataFrame) -> DataFrame:
        """Add the label for each row's ``class_index``. A null or unseen index fails the job."""
        return self._translate(df, CLASS_INDEX, self.label)

    def _translate(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        # Spark knows the saved table's size, so it can broadcast it or split skewed partitions.
        joined = df.drop(output_col).join(
            self.table.select(input_col, output_col), input_col, "left"
        )
        unseen_error = F.raise_error(
            F.concat_ws(" ", F.lit(f"unseen {input_col}:"), input_col)
        )
        return joined.select(
            *df.drop(output_col).columns,
            F.coalesce(output_col, unseen_error).alias(output_col),
        )
