"""Mix sources to target weights, filling each source's word budget with whole documents.

Each source is first repeated in full as many times as its target allows. The remaining budget is a
subset-sum problem over document lengths, solved on the length histogram. Seeded sampling then
selects the required number of documents of each length.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import concat_bytes, iter_chunk_slices
from skytally.llm.frames import (
    null_safe_join,
    deduplicate_by_id,
    materialize,
    text_bytes,
    unique_column_name,
    with_shuffled_rank,
)
from skytally.llm.tasks import Batches, make_arrow_udf, map_batches, iter_row_groups
from skytally.operators.layout import broadcast_if_small
from skytally.operators.ranking import with_running_total

# Words of each budget reserved for the exact solver; the rest is allocated proportionally.
_EXACT_FIT_WORDS = 1 << 15


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in a mix of ``volume`` times the corpus word count.

    ``weights`` has a ``weight`` per ``source``; sources without a positive weight get no copies.
    Each source is capped at ``max_repeats`` times its word count, and any shortfall is redistributed
    to the others by weight. Returns ``doc_id``, ``source``, ``size`` (words split on ASCII
    whitespace), ``source_size``, the source's ``target``, ``copies`` and ``taken`` (copies * size).

    A null source is treated as a regular source. Null or blank text has size 0 and no copies, and
    text is never truncated. Documents of equal size are sampled deterministically from the seed.
    Rows with a null id are dropped, and duplicate ids are deduplicated, keeping the maximum text.
    Other columns are ignored, and empty input returns no rows.
    """
    if volume < 0 or max_repeats < 1:
        raise ValueError(
            "volume must not be negative, and max_repeats must be at least 1"
        )
    size = make_arrow_udf(docs.sparkSession, _count_words, "BIGINT")(text_bytes())
    unique_docs = deduplicate_by_id(docs.select("doc_id", "source", "text"))
    sizes = materialize(unique_docs.select("doc_id", "source", size.alias("size")))
    counts = materialize(sizes.groupBy("source", "size").count())
    targets = _compute_source_targets(counts, weights, volume, max_repeats)
    quotas = _compute_quotas(null_safe_join(counts, targets, ["source"]), seed)
    ranked = with_shuffled_rank(sizes, ["source", "size"], seed)
    copies = F.col("passes") + (F.col("rank") < F.col("quota")).cast("long")
    return (
        null_safe_join(ranked, quotas, ["source", "size"])
        .select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to its ``copies`` in ``mix``."""
    copies_col = unique_column_name()
    selected = materialize(
        mix.where(F.col("copies") > 0).select(
            "doc_id", F.col("copies").alias(copies_col)
        )
    )
    joined = null_safe_join(
        deduplicate_by_id(docs), broadcast_if_small(selected), ["doc_id"], "inner"
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = materialize(docs.groupBy("source").count())
    ranked = with_running_total(sources, [F.asc_nulls_last("source")], "count")
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each positive size to select to meet ``budget``.

    Most of a large budget is allocated proportionally, which preserves the size distribution. The
    remainder is bounded by the longest document rather than the corpus size, and is matched as
    closely as the unselected documents allow.
    """
    selected = np.zeros_like(counts)
    remaining = max(budget - _EXACT_FIT_WORDS, 0)
    fraction = remaining / max(int(sizes @ counts), 1)
    deficit = 0.0
    for index in np.argsort(-sizes).tolist():
        size = int(sizes[index])
        count = int(counts[index])
        deficit += fraction * size * count
        selected[index] = num_docs = max(
            min(int(deficit / size + rng.random()), count, remaining // size), 0
        )
        deficit = deficit - num_docs * size
        remaining = remaining - num_docs * size
    return selected + _bounded_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), rng
    )


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total size is closest to ``budget``, preferring the lower on ties."""
    # Any total above twice the budget is further off than selecting nothing.
    limit = 2 * budget
    items = []
    for index, available in enumerate(np.minimum(counts, limit // sizes).tolist()):
        # Binary splitting: items of 1, 2, 4, ... documents plus a remainder can form any count.
        for power in range(available.bit_length()):
            items.append((index, min(1 << power, available - (1 << power) + 1)))
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    last_item = np.zeros(limit + 1, np.int32)
    for item_index in rng.permutation(len(items)).tolist():
        if reachable[budget]:
            break
        index, num_docs = items[item_index]
        num_words = int(sizes[index]) * num_docs
        new_sums = (
            np.flatnonzero(reachable[:-num_words] & ~reachable[num_words:]) + num_words
        )
        reachable[new_sums], last_item[new_sums] = True, item_index
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    selected = np.zeros_like(counts)
    while total:
        index, num_docs = items[last_item[total]]
        selected[index] += num_docs
        total -= sizes[index] * num_docs
    return selected


def _compute_source_targets(
    counts: DataFrame, weights: DataFrame, volume: float, max_repeats: int
) -> DataFrame:
    """Compute targets by water-filling: raise words per weight until uncapped sources fill the rest."""
    sizes = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weight = F.col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < float("inf"))).groupBy(
        "source"
    )
    sources = null_safe_join(
        sizes, valid_weights.agg(F.max(weight).alias("weight")), ["source"]
    )
    sources = materialize(sources.fillna({"weight": 0.0}))
    limit = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > limit
        total, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        candidate = float(
            (Fraction(volume) * total - (capped_words or 0)) / Fraction(uncapped_weight)
        )
        if candidate <= words_per_weight:
            break
        words_per_weight = candidate
    return sources.select(
        "source",
        "source_size",
        F.least(weight * words_per_weight, limit).alias("target"),
    )


def _compute_quotas(counts: DataFrame, seed: int) -> DataFrame:
    """Compute, per source and size, the full ``passes`` and ``quota`` of documents with an extra copy.

    A source of ``n`` words has fewer than ``sqrt(2 * n) + 1`` distinct sizes, so they fit in one task.
    """

    def fit_source_budgets(batches: Batches) -> Batches:
        for source, group in iter_row_groups(batches, "source"):
            batch = pa.RecordBatch.from_pylist(list(group))
            sizes = batch["size"].to_numpy()
            doc_counts = batch["count"].to_numpy()
            source_size = batch["source_size"][0].as_py()
            target = batch["target"][0].as_py()
            passes, budget = divmod(round(target), max(source_size, 1))
            has_words = sizes > 0
            quota = np.zeros_like(doc_counts)
            rng = np.random.default_rng([seed % (1 << 64), source_size])
            quota[has_words] = fit_budget(
                sizes[has_words], doc_counts[has_words], budget, rng
            )
            yield pa.record_batch(
                {
                    "source": pa.array([source] * len(sizes), pa.string()),
                    "size": sizes,
                    "source_size": batch["source_size"],
                    "target": batch["target"],
                    "passes": passes * has_words,
                    "quota": quota,
                }
            )

    schema = "source STRING, size BIGINT, source_size BIGINT, target DOUBLE, passes BIGINT, quota BIGINT"
    sorted_counts = counts.repartition("source").sortWithinPartitions("source", "size")
    return map_batches(sorted_counts, fit_source_budgets, schema)


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for chunk in iter_chunk_slices(texts):
        data, offsets = concat_bytes(texts[chunk])
        is_space = (data == 32) | ((data >= 9) & (data <= 13))
        follows_boundary = np.append(True, is_space)
        follows_boundary[offsets] = True
        word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_space)
        counts[chunk] = np.diff(np.searchsorted(word_starts, offsets))
    return pa.array(counts)
