import numpy as np
import pytest

from skytally.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from skytally.llm.output_codes import (
    OutputCodeClassifier,
    generate_codewords,
    fit_output_code_classifier,
)
from tests.llm.support import (
    collect_by_id,
    synthetic_language_text,
    texts_table,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, table

LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, synthetic_language_text(lang, seed, 60))
        for lang in ("aa", "bb", "cc")
        for seed in range(80)
    ]
    rows += [(None, "x"), ("dd", None), ("dd", "1")]
    return fit_language_model(table(spark, rows, LABELLED_SCHEMA))


def test_predicts_language_of_held_out_texts(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    labels = [model.languages[seed % 3] for seed in range(90)]
    texts = [
        synthetic_language_text(lang, 1000 + seed, 8).upper()
        for seed, lang in enumerate(labels)
    ]
    predictions = collect_by_id(identify_languages(texts_table(spark, texts), model))
    assert [predictions[seed].lang_pred for seed in range(90)] == labels
    assert all(
        0.5 < row.score <= 1 and not row.ambiguous for row in predictions.values()
    )


def test_random_codewords_classify_many_languages():
    classes = np.arange(1200) % 12
    texts = [synthetic_language_text(int(c), n, 12) for n, c in enumerate(classes)]
    classifier = fit_output_code_classifier(texts, classes)
    held_out = [
        synthetic_language_text(int(c), -n - 5000, 12)
        for n, c in enumerate(classes[:240])
    ]
    assert (
        np.mean(classifier.probabilities(held_out).argmax(axis=1) == classes[:240])
        > 0.97
    )


def test_decode_corrects_single_bit_errors_and_applies_bit_weights():
    codewords = generate_codewords(4, np.random.default_rng(0))
    bit_weights = np.full(codewords.shape, 1 / 7)
    for error_bit in range(7):
        margins = np.where(codewords, 3.0, -3.0) * np.where(
            np.arange(7) == error_bit, -1, 1
        )
        decoded = OutputCodeClassifier(codewords, None, bit_weights, 1).decode(margins)
        assert decoded.argmax(axis=1).tolist() == [0, 1, 2, 3]
    # When two codewords are equidistant, decoding prefers the one whose mismatched bits weigh less.
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    tied_margins = np.where(codewords[:1], 3.0, -3.0)
    tied_margins[0, flipped_bits] *= -1
    first_prob, second_prob, *_ = OutputCodeClassifier(
        codewords, None, bit_weights, 1
    ).decode(tied_margins)[0]
    assert first_prob == pytest.approx(second_prob)
    bit_weights[0, flipped_bits] = 0.01
    assert (
        OutputCodeClassifier(codewords, None, bit_weights, 1).decode(tied_margins)[0, 0]
        > 0.7
    )


def test_handles_edge_case_rows(spark, model):
    mostly_cc = f"{synthetic_language_text('aa', 1, 2000)} {synthetic_language_text('cc', 2, 200_000)}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! ²"),
        (3, "текст"),
        (4, mostly_cc),
        *[(None, "?")] * 2,
    ]
    docs = with_clashing_columns(texts_table(spark, rows))
    predictions = identify_languages(docs, model)
    assert predictions.columns == [*docs.columns, "ambiguous"]
    actual = collect_sorted_rows(
        predictions.select("doc_id", "lang_pred", "score", "ambiguous")
    )
    assert actual[:5] == [
        (doc_id, "und", 0.0, True) for doc_id in (None, None, 0, 1, 2)
    ]
    assert actual[5][3] and actual[6][1] == "cc"
    identified = keep_identified(docs, model)
    assert collect_sorted_rows(identified.select("doc_id", "lang_pred")) == [
        (4, "extra")
    ]
    assert identify_languages(docs.limit(0), model).collect() == []


def test_batch_predictions_match_individual_predictions(model):
    texts = [
        synthetic_language_text("aa", 1, 2),
        "",
        synthetic_language_text("bb", 1, 3),
    ]
    individual_probs = np.vstack(
        [model.classifier.probabilities([text]) for text in texts]
    )
    assert np.array_equal(model.classifier.probabilities(texts), individual_probs)


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0.0)), ([("aa", "ba")], ("aa", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, verdict):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    predictions = identify_languages(texts_table(spark, ["some text"]), model)
    assert collect_sorted_rows(predictions.select("lang_pred", "score")) == [verdict]
