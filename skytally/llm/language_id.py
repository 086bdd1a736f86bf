"""Language identification using error-correcting output codes, trained on labelled documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import iter_chunk_slices
from skytally.llm.frames import text_bytes, with_fields, with_shuffled_rank
from skytally.llm.output_codes import OutputCodeClassifier, fit_output_code_classifier
from skytally.llm.tasks import make_arrow_udf

UNDETERMINED = "und"
# Take one excerpt of each length per sampled document, so training also covers short texts.
EXCERPT_LENGTHS = (8, 16, 32, 64, 128, 256)

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
_TEXT_BYTES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels and their classifier, which is None if there are no languages."""

    languages: tuple[str, ...]
    classifier: OutputCodeClassifier | None


def fit_language_model(labelled: DataFrame, sample_rows: int = 6000) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    The model is fitted on at most ``sample_rows`` distinct texts, or one per language if that is
    more. The sample is stratified evenly by language, and both the texts and their excerpt offsets
    are selected by hashing the text. If no rows qualify, the model has no languages.
    """
    labelled = labelled.select("lang", "text").where(F.col("lang").isNotNull())
    rows_per_language = max(
        sample_rows // max(labelled.select("lang").distinct().count(), 1), 1
    )
    valid_docs = labelled.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    ranked_keys = with_shuffled_rank(
        valid_docs.select("lang", "draw").distinct(), ["lang"], seed=0
    )
    sampled_keys = ranked_keys.where(F.col("rank") < rows_per_language)
    n_offsets = F.greatest(F.length("text") - F.col("length") + 1, F.lit(1))
    start = (F.pmod(F.xxhash64("draw", "length"), n_offsets) + 1).cast("int")
    excerpts = (
        valid_docs.join(F.broadcast(sampled_keys), ["lang", "draw"], "left_semi")
        .withColumn("length", F.explode(F.lit(list(EXCERPT_LENGTHS))))
        .select(
            "draw",
            "lang",
            F.make_valid_utf8(F.substring("text", start, F.col("length"))),
        )
        .distinct()
    )
    sample = sorted(excerpts.collect())
    if not sample:
        return LanguageModel((), None)
    _, labels, texts = zip(*sample)
    languages, classes = np.unique(np.array(labels, object), return_inverse=True)
    return LanguageModel(tuple(languages), fit_output_code_classifier(texts, classes))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score`` from 0 to 1 and an ``ambiguous`` flag.

    Only ``text`` is used, and it is never truncated. A prediction is ambiguous if the top two
    scores are within ``min_margin``; ties resolve to the first language in sorted order. Texts that
    are null or have no letters get an ambiguous ``und`` with score 0, as do all texts if the model
    has no languages. Rows are processed independently, so duplicates are preserved and empty input
    returns no rows. Other columns pass through, but any named like the new ones are overwritten.
    """
    return with_fields(docs, _predict_language(docs, model, min_margin))


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Filter to rows with an unambiguous :func:`identify_languages` prediction, adding no columns."""
    return docs.where(~_predict_language(docs, model, min_margin)["ambiguous"])


def _predict_language(
    docs: DataFrame, model: LanguageModel, min_margin: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages = broadcast_model.value.languages
        classifier = broadcast_model.value.classifier
        # Column 0 represents UNDETERMINED, which argmax selects when all probabilities are zero.
        probabilities = np.zeros((len(texts), len(languages) + 2))
        for chunk in (
            iter_chunk_slices(texts, _TEXT_BYTES_PER_BATCH) if classifier else ()
        ):
            decoded = [
                text.decode(errors="replace") for text in texts[chunk].to_pylist()
            ]
            has_letter = np.array([any(map(str.isalpha, text)) for text in decoded])
            probabilities[chunk, 1:-1] = (
                classifier.probabilities(decoded) * has_letter[:, None]
            )
        second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *languages]).take(
            probabilities.argmax(axis=1)
        )
        columns = [predictions, top_score, top_score - second_score <= min_margin]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    return make_arrow_udf(docs.sparkSession, predict_batch, _PREDICTION_SCHEMA)(
        text_bytes()
    )
