"""Resumable model selection: tune, evaluate and save one model per family."""

import json
import logging
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.jobs.catalogue import UNUSABLE, write_unusable_rows
from skytally.learning.classifier import (
    MODEL_TYPES,
    ModelSpec,
    TreeModel,
    fit_binary_preprocessor,
    in_cache,
    run_in_parallel,
    model_auc,
    predicted_label,
    with_raw_predictions_per_model,
)
from skytally.learning.model_folder import PIPELINE_DIR, ModelFolder
from skytally.learning.preparation import Preprocessor
from skytally.learning.tuning import (
    FAMILIES,
    Search,
    split_size_aggregates,
    cache_prepared_rows,
    require_both_classes_in_split,
    tune,
)
from skytally.operators.catalogue import Catalogue
from skytally.sources import folders

log = logging.getLogger(__name__)

IfExists = Literal["refuse", "resume", "replace"]

RUN_METADATA_FILE = "run.json"


@dataclass(frozen=True)
class SelectionResult:
    """The result of :func:`select_models`. ``fitted`` excludes the families in ``reused``."""

    models: ModelFolder
    search: Search
    preparation: Preprocessor
    fitted: dict[str, TreeModel]
    reused: tuple[str, ...]

    def predictions(self, catalogue: Catalogue) -> DataFrame:
        """Score usable rows with each family's best model, adding ``split`` and report fields."""
        best_models = self.fitted | {
            family: self.models.load_model(family) for family in self.reused
        }
        reports = [self.models.read_report(family) for family in best_models]
        prepared_df = self.preparation.scale(catalogue.usable().rows)
        is_test = self.search.part(catalogue.key) == "test"

        def get_report_column(field: str, sql_type: str) -> Column:
            values = F.lit([report[field] for report in reports])
            return values[F.col("model_no")].cast(sql_type)

        return with_raw_predictions_per_model(
            prepared_df, list(best_models.values())
        ).select(
            get_report_column("model_id", "string").alias("model_id"),
            catalogue.key,
            catalogue.label,
            F.when(is_test, "test").otherwise("train").alias("split"),
            get_report_column("maxDepth", "int").alias("max_depth"),
            get_report_column("maxBins", "int").alias("max_bins"),
            predicted_label(self.preparation).alias("prediction"),
            F.col("votes")[1].alias("score"),
            get_report_column("AUC", "double").alias("test_auc"),
        )


def select_models(
    catalogue: Catalogue,
    output: str,
    search: Search = Search(),
    families: Sequence[str] = FAMILIES,
    if_exists: IfExists = "refuse",
    prepare_on_test_rows: bool = True,
) -> SelectionResult:
    """Tune each family, refit its best model on all training rows, then evaluate and save it.

    By default, fails if ``output`` already contains models. ``replace`` archives them to
    ``_replaced`` and starts over. ``resume`` reuses the saved preprocessor and completed families,
    and requires the same rows and settings so that the split is unchanged.

    The preprocessor is fitted on all usable rows unless ``prepare_on_test_rows`` is false. Trees
    are scale-invariant, so this does not leak test data.
    """
    spark = catalogue.rows.sparkSession
    unknown = set(families) - set(MODEL_TYPES)
    if unknown:
        raise ValueError(
            f"unknown families {sorted(unknown)}; choose from {list(MODEL_TYPES)}"
        )
    models = ModelFolder(spark, output)
    _handle_existing_output(models, if_exists)
    reused = tuple(family for family in families if models.is_finished(family))
    pending = [family for family in families if family not in reused]
    with ExitStack() as stack:
        with in_cache(catalogue) as cached:
            rows = cached.usable().rows.withColumn("part", search.part(cached.key))
            summary = _summarize(cached.with_rows(rows))
            run = _build_run_metadata(cached, search, prepare_on_test_rows, summary)
            if _is_resumable(models, run):
                preprocessor = models.load_preparation()
            else:
                fit_df = (
                    rows
                    if prepare_on_test_rows
                    else rows.where(F.col("part") != "test")
                )
                preprocessor = fit_binary_preprocessor(cached.with_rows(fit_df))
                _initialize_run(models, cached, preprocessor, run)
            for split in ("test", "validation") if search.has_rivals else ("test",):
                require_both_classes_in_split(split, summary)
            prepared_df = stack.enter_context(cache_prepared_rows(preprocessor, rows))
            # Materialize this cache so that the raw rows can be unpersisted.
            prepared_df.count()
        refit = partial(_refit_and_save, prepared_df, search, models, run)
        best_models = run_in_parallel(spark, refit, tune(prepared_df, search, pending))
    return SelectionResult(
        models, search, preprocessor, dict(zip(pending, best_models)), reused
    )


def _refit_and_save(
    prepared_df: DataFrame,
    search: Search,
    models: ModelFolder,
    run: dict,
    spec: ModelSpec,
) -> TreeModel:
    """Refit a family's best model on all training rows, then evaluate and save it."""
    family = spec.family
    is_test = F.col("part") == "test"
    model = spec.fit(prepared_df.where(~is_test))
    auc = model_auc(model, prepared_df.where(is_test), search.rank_by)
    folders.archive_existing(models.spark, models.path, family)
    models.save_model(family, model)
    row_counts = {"n_usable": run["n_usable"], "n_test": run["n_test"]}
    models.write_report(family, model, {**row_counts, "AUC": auc})
    log.info(
        "%s: depth %d, %d bins, test AUC %s", family, spec.max_depth, spec.max_bins, auc
    )
    return model


def _handle_existing_output(models: ModelFolder, if_exists: IfExists) -> None:
    for name in (*MODEL_TYPES, RUN_METADATA_FILE, PIPELINE_DIR, UNUSABLE):
        if if_exists == "replace":
            folders.archive_existing(models.spark, models.path, name)
        elif if_exists != "resume":
            folders.fail_if_exists(models.spark, f"{models.path}/{name}")


def _summarize(usable: Catalogue) -> dict:
    """Compute the split sizes and a checksum of the rows in a single pass."""
    row_hash = F.xxhash64(usable.key, usable.label, *usable.features).cast(
        "decimal(38, 0)"
    )
    checksum = F.sum(row_hash).cast("string").alias("checksum")
    summary = usable.rows.agg(
        F.count("*").alias("n_usable"), checksum, *split_size_aggregates(usable)
    )
    return summary.first().asDict()


def _build_run_metadata(
    catalogue: Catalogue, search: Search, prepare_on_test_rows: bool, summary: dict
) -> dict:
    """Return the inputs that determine the split and preprocessor, round-tripped through JSON."""
    settings = {
        "features": catalogue.features,
        "prepare_on_test_rows": prepare_on_test_rows,
    }
    row_stats = {name: summary[name] for name in ("n_usable", "n_test", "checksum")}
    return json.loads(json.dumps({**asdict(search), **settings, **row_stats}))


def _is_resumable(models: ModelFolder, run: dict) -> bool:
    path = f"{models.path}/{RUN_METADATA_FILE}"
    if not folders.exists(models.spark, path):
        if models.finished_families():
            raise ValueError(
                f"cannot resume {models.path}: it has models but no {RUN_METADATA_FILE}"
            )
        return False
    saved_run = folders.read_json(models.spark, path)
    changed_keys = sorted(key for key in run if run[key] != saved_run.get(key))
    if changed_keys:
        raise ValueError(
            f"cannot resume {models.path}: {changed_keys} differ from its first start"
        )
    return True


def _initialize_run(
    models: ModelFolder, catalogue: Catalogue, preprocessor: Preprocessor, run: dict
) -> None:
    """Write the artifacts shared by all families, with run metadata last as a commit marker."""
    for name in (UNUSABLE, PIPELINE_DIR):
        folders.archive_existing(models.spark, models.path, name)
    write_unusable_rows(catalogue, models.path)
    models.save_preparation(preprocessor)
    folders.write_json(models.spark, f"{models.path}/{RUN_METADATA_FILE}", run)
