import json
import math
import shutil
import threading
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from skytally.jobs.scoring import open_model
from skytally.jobs.selection import select_models
from skytally.jobs.training import train_tree
from skytally.learning import classifier, export, tuning
from skytally.learning.classifier import (
    PARALLEL_FITS_SETTING,
    ModelSpec,
    run_in_parallel,
)
from skytally.learning.tuning import Search
from skytally.operators.catalogue import Catalogue
from skytally.session import temporary_defaults
from tests.support import get_file_mtimes, collect_sorted_rows, table

SMALL_SEARCH = Search(depths=(1, 3), bins=(16,))


@pytest.fixture(scope="module")
def catalogue(spark):
    """XOR data that no sum of decision stumps separates. Stars are the majority, so get index 0."""
    points = np.random.default_rng(2).random((600, 2))
    rows = [
        (object_id, x, y, "galaxy" if (x > 0.75) != (y > 0.75) else "star")
        for object_id, (x, y) in enumerate(points)
    ]
    rows += [(-1, math.nan, 0.0, "star"), (-2, 0.0, 0.0, "Star"), (-3, 0.0, 0.0, None)]
    return Catalogue.of(
        table(spark, rows, "object_id BIGINT, x DOUBLE, y DOUBLE, type STRING")
    )


@pytest.fixture(scope="module")
def selection(catalogue, tmp_path_factory):
    return select_models(
        catalogue, str(tmp_path_factory.mktemp("models")), SMALL_SEARCH
    )


@pytest.fixture
def saved_copy(selection, output):
    return shutil.copytree(selection.models.path, output)


def test_train_tree_prints_preview_and_quarantines_unusable_rows(
    spark, catalogue, output, capsys
):
    report = train_tree(catalogue, output)
    preview = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert preview[0].replace(" ", "") == "|prediction|class_index|features|"
    assert len(preview) == 6
    assert report.predictions.count() == 600
    assert [
        row[0] for row in collect_sorted_rows(spark.read.parquet(f"{output}/unusable"))
    ] == [-3, -2, -1]


def test_training_requires_both_classes(catalogue, output):
    with pytest.raises(ValueError, match="both"):
        train_tree(catalogue.where(F.col("type") == "star"), output)


def test_fits_run_sequentially_when_parallelism_is_one(spark):
    with temporary_defaults(spark, {PARALLEL_FITS_SETTING: "1"}):
        thread_ids = run_in_parallel(spark, lambda _: threading.get_ident(), range(6))
    assert len(set(thread_ids)) == 1


def test_select_best_spec_prefers_simpler_model_on_ties():
    auc_by_spec = {spec: 0.9 for spec in reversed(Search().grid("dt"))} | {
        ModelSpec("rf"): 1.0
    }
    assert tuning.select_best_spec(auc_by_spec, "dt") == ModelSpec("dt", 3, 10, 12345)


def test_saved_models_load_in_mllib_and_reported_auc_matches_evaluator(
    catalogue, selection
):
    model_dir = selection.models.path
    report = json.loads(Path(model_dir, "rf", "params.json").read_text())
    expected_params = {
        "maxDepth": 3,
        "numTrees": 20,
        "impurity": "gini",
        "bootstrap": True,
    }
    assert expected_params.items() <= report.items()
    test_df = catalogue.usable().rows.where(SMALL_SEARCH.part("object_id") == "test")
    prepared_df = PipelineModel.load(f"{model_dir}/pipeline").transform(test_df)
    predictions_df = RandomForestClassificationModel.load(f"{model_dir}/rf").transform(
        prepared_df
    )
    evaluator = BinaryClassificationEvaluator(labelCol="class_index", numBins=0)
    assert report["AUC"] == pytest.approx(evaluator.evaluate(predictions_df))
    assert (report["n_usable"], report["n_test"]) == (600, test_df.count())


@pytest.mark.parametrize("family", ["dt", "rf"])
def test_models_decode_predictions_using_fitted_label_index(
    spark, catalogue, selection, output, family
):
    assert selection.preparation.classes == ("star", "galaxy")
    export.export_models(selection.models, output)
    saved_df, deployed_df = (
        open_model(spark, model_dir, family)
        .classify(catalogue.rows)
        .select("object_id", "type", "prediction")
        for model_dir in (selection.models.path, output)
    )
    assert collect_sorted_rows(saved_df) == collect_sorted_rows(deployed_df)
    assert saved_df.where("prediction = type").count() > 550
    assert collect_sorted_rows(saved_df.where("prediction IS NULL")) == [
        (-1, "star", None)
    ]


def test_replacing_saved_models_is_opt_in_and_archives_originals(catalogue, saved_copy):
    original_mtimes = get_file_mtimes(saved_copy)
    with pytest.raises(FileExistsError):
        select_models(catalogue, saved_copy, SMALL_SEARCH)
    assert get_file_mtimes(saved_copy) == original_mtimes
    stump_config = Search(depths=(1,), bins=(8,))
    new_selection = select_models(
        catalogue, saved_copy, stump_config, ["dt"], if_exists="replace"
    )
    assert collect_sorted_rows(
        new_selection.models.reports().select("model_id", "max_depth")
    ) == [("dt", 1)]
    assert len(list(Path(saved_copy, "_replaced").glob("*/params.json"))) == 2


def test_resume_refits_only_partially_saved_family(catalogue, selection, saved_copy):
    Path(saved_copy, "rf", "params.json").unlink()
    original_mtimes = get_file_mtimes(f"{saved_copy}/dt") | get_file_mtimes(
        f"{saved_copy}/pipeline"
    )
    repartitioned = catalogue.with_rows(catalogue.rows.repartition(5))
    resumed = select_models(repartitioned, saved_copy, SMALL_SEARCH, if_exists="resume")
    assert (resumed.reused, list(resumed.fitted)) == (("dt",), ["rf"])
    assert original_mtimes.items() <= get_file_mtimes(saved_copy).items()
    original_splits, resumed_splits = (
        collect_sorted_rows(
            run.predictions(catalogue).select("model_id", "object_id", "split")
        )
        for run in (selection, resumed)
    )
    assert original_splits == resumed_splits


def test_resume_rejects_changed_data_or_config(catalogue, saved_copy):
    modified_catalogue = catalogue.with_rows(
        catalogue.rows.withColumn("x", F.col("x") * 2)
    )
    with pytest.raises(ValueError, match="checksum"):
        select_models(modified_catalogue, saved_copy, SMALL_SEARCH, if_exists="resume")
    with pytest.raises(ValueError, match="depths"):
        select_models(catalogue, saved_copy, Search(), if_exists="resume")


def test_model_selection_respects_parallel_fit_limit(
    spark, catalogue, output, monkeypatch
):
    def fit_and_record(spec, prepared_df):
        active_specs.append(spec)
        concurrency_samples.append(len(active_specs))
        model = original_fit(spec, prepared_df)
        active_specs.remove(spec)
        return model

    original_fit = ModelSpec.fit
    active_specs = []
    concurrency_samples = []
    monkeypatch.setattr(ModelSpec, "fit", fit_and_record)
    with temporary_defaults(spark, {PARALLEL_FITS_SETTING: "2"}):
        select_models(catalogue, output, SMALL_SEARCH)
    assert (len(concurrency_samples), max(concurrency_samples)) == (6, 2)


def test_deep_forest_caches_node_ids_without_changing_trees(catalogue, selection):
    prepared_df = selection.preparation.apply(catalogue.usable().rows)
    model = ModelSpec("rf", max_depth=10).fit(prepared_df)
    baseline_model = RandomForestClassifier(
        labelCol="class_index", featuresCol="scaled_features", maxDepth=10, seed=123
    ).fit(prepared_df)
    assert model.getCacheNodeIds()
    assert max(tree.depth for tree in model.trees) > 5
    assert (
        model.toDebugString.splitlines()[1:]
        == baseline_model.toDebugString.splitlines()[1:]
    )


def test_tuning_fits_sequentially_when_data_exceeds_cache_budget(
    catalogue, monkeypatch
):
    def fit_and_record(spec, prepared_df):
        thread_ids.append(threading.get_ident())
        return original_fit(spec, prepared_df)

    original_fit, thread_ids = ModelSpec.fit, []
    monkeypatch.setattr(ModelSpec, "fit", fit_and_record)
    monkeypatch.setattr(classifier, "HELD_ROWS_PER_CORE", 50)
    assert tuning.grid_scores(catalogue, SMALL_SEARCH).count() == 4
    assert (len(thread_ids), len(set(thread_ids))) == (4, 1)


def test_export_rejects_models_with_unsupported_classes(spark, output):
    columns = "id AS object_id", "id / 2 AS x", "if(id < 50, 'a', 'b') AS type"
    custom_catalogue = Catalogue.of(
        spark.range(100).selectExpr(*columns), classes=("a", "b")
    )
    models = select_models(
        custom_catalogue, output, Search(depths=(1,), bins=(2,)), ["dt"]
    ).models
    with pytest.raises(ValueError, match="only the classes galaxy and star"):
        export.export_models(models, f"{output}/tables")
