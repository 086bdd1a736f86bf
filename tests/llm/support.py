"""Shared test data helpers for the corpus operators. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Names that the operators use for output and internal columns.
CLASHING_COLUMNS = (
    "count rank size name block hash key label root length start score kept copies target weight "
    "row data place width identity spans lang_pred piece offset host path rule verdict site line"
).split()


def texts_table(spark, texts):
    """Create a ``doc_id``, ``text`` DataFrame from a list of texts or ``(doc_id, text)`` pairs."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return table(spark, rows, "doc_id BIGINT, text STRING")


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def synthetic_language_text(language, seed, num_words):
    """Generate text in a synthetic language with its own syllables over a shared alphabet."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdgklmnprst") + language_rng.choice("aeiouäé")
        for _ in range(14)
    ]
    word_syllables = (
        text_rng.choices(syllables, k=text_rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def apply_random_edits(text, seed, num_edits):
    """Return ``text`` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacement = [f"x{rng.randrange(50)}"] * rng.randrange(2)
        words[index : index + rng.randrange(2)] = replacement
    return " ".join(words)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
