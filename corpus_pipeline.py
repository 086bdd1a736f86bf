"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input schema.
A document sampled twice during source mixing appears as two rows and is packed twice.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.llm.exact_dedup import drop_exact_duplicates
from skytally.llm.frames import materialize
from skytally.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from skytally.llm.language_id import keep_identified
from skytally.llm.mixing import repeat_documents
from skytally.llm.queries import train_language_model, build_production_mix, pack
from skytally.operators.layout import repartition_for_parallelism
from skytally.sources.folders import scratch_folder
from skytally.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that have no letters or whose language is ambiguous."""
    return keep_identified(
        repartition_for_parallelism(docs), train_language_model(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, JaccardJoinConfig(shingle_words=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return repeat_documents(docs, build_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(final_stage(spark, docs, sf_dir))
