"""Corpus operators with their production parameters, exposed as ``(spark, data_dir)`` queries."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.exact_dedup import find_exact_duplicates
from skytally.llm.example_pages import generate_example_pages
from skytally.llm.frames import deduplicate_by_id, materialize, text_bytes
from skytally.llm.html_extraction import extract_main_text, fit_content_model
from skytally.llm.jaccard_join import JaccardJoinConfig, near_duplicate_components
from skytally.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from skytally.llm.line_dedup import drop_site_boilerplate
from skytally.llm.mixing import mix_sources, assign_cyclic_weights
from skytally.llm.packing import pack_documents
from skytally.llm.repeats import remove_repeats
from skytally.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from skytally.llm.vector_search import quantize, top_inner_products
from skytally.llm.web import url_host, visible_text
from skytally.operators.layout import (
    create_small_dataframe,
    repartition_for_parallelism,
)
from skytally.sources.tables import table_path

FOLDS = 5
NEAR_DUPLICATES = JaccardJoinConfig(shingle_words=3, threshold=0.9)
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
VECTOR_SCALE = 1024
QUERY_EVERY = 100


def is_held_out() -> Column:
    """Return whether a document is in the fold held out from language model training."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the production language model on the documents that are not held out."""
    return fit_language_model(docs.where(~is_held_out()))


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Build the production mix: 1.5 times the corpus size, with at most two copies per document."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), volume=1.5, max_repeats=2
    )


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with production settings. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(vocabulary_dir, VOCABULARY_FILE), END_ID)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, ads, comments and markup."""
    model = fit_content_model(generate_example_pages(spark))
    extracted = extract_main_text(
        repartition_for_parallelism(_read_table(spark, data_dir, "pages")), model
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = _read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        repartition_for_parallelism(docs.select("doc_id", "text")),
        train_language_model(docs),
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text without the boilerplate lines common on its host."""
    pages = _read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        visible_text(F.col("html")).alias("text"),
    )
    return drop_site_boilerplate(materialize(pages))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 4,096-token sequences and return each piece's position."""
    return pack(_read_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest id with identical text, along with the text's SHA-256."""
    docs = _read_table(spark, data_dir, "documents")
    digests = deduplicate_by_id(docs).select(
        "doc_id", F.sha2(text_bytes(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


EXACT_DUPLICATE_GROUPS_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return near_duplicate_components(
        _read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and the remaining text's SHA-256."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the production mix, including repeats."""
    mix = build_production_mix(_read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching URL rule and whether the page is allowed."""
    verdicts = apply_url_rules(
        _read_table(spark, data_dir, "pages"),
        create_small_dataframe(spark, URL_RULES, RULES_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
    WITH rules(verdict, site, start) AS (VALUES {", ".join(map(str, URL_RULES))}),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host
        FROM pages)
    SELECT page_id, host, path, site || start AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by quantized inner product for every 100th embedding."""
    vector = quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = _read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, k=10
    )


NEAREST_VECTORS_SQL = f"""
    WITH vectors AS (
        SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {QUERY_EVERY} = 0)
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 10"""


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
