"""Prepare a catalogue for training: load raw files, split it, and preprocess its features."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.splits import random_draw, assign_split
from skytally.learning.model_folder import ModelFolder
from skytally.learning.preparation import Preprocessor
from skytally.operators.catalogue import Catalogue
from skytally.operators.catalogue_lines import check_headers, decode_catalogue_lines
from skytally.sources.tables import write_by_status, write_table

DEFAULT_SPLIT_WEIGHTS = MappingProxyType({"train": 0.7, "test": 0.3})
UNUSABLE = "unusable"


def load_raw_catalogue(lines: DataFrame, output_path: str) -> DataFrame:
    """Validate all headers, then parse the lines and write them partitioned by status.

    Typed rows go to ``output_path/status=ok`` and invalid lines to the other partitions.
    """
    check_headers(lines)
    return write_by_status(decode_catalogue_lines(lines), output_path)


def write_unusable_rows(catalogue: Catalogue, output_path: str) -> None:
    """Write the rows that cannot be used for training to ``output_path/unusable``."""
    catalogue.rows.where(~catalogue.is_usable).write.parquet(
        f"{output_path}/{UNUSABLE}"
    )


def write_random_split(
    df: DataFrame,
    key_col: str,
    output_path: str,
    weights: Mapping[str, float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = 123,
) -> DataFrame:
    """Randomly split rows by weight and write them to ``output_path/split=<name>`` in one pass."""
    split = assign_split(random_draw(F.col(key_col), seed), weights)
    return write_table(df.withColumn("split", split), output_path, divide_by="split")


def prepare_catalogue(catalogue: Catalogue, output_path: str) -> DataFrame:
    """Fit the preprocessor on all usable rows, save it, and transform them with the saved copy."""
    usable_catalogue = catalogue.usable()
    model_folder = ModelFolder(usable_catalogue.rows.sparkSession, output_path)
    model_folder.save_preparation(Preprocessor.fit(usable_catalogue))
    return model_folder.load_preparation().table(usable_catalogue)
