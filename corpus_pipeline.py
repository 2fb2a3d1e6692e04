"""Training corpus pipeline: quality and language filtering, near-duplicate removal, source mixing, sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the directory
of the corpus tables. All stages except the last preserve the input columns. Empty input produces empty output.

Texts are never truncated, and extra columns are passed through regardless of their names. Duplicate rows get the same
result from the filters, are removed by deduplication, and count as separate rows in mixing and packing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import languages, mixing, packing, quality
from barlytics.llm.jaccard.join import drop_near_duplicates
from barlytics.llm.queries import sample_standard_mix, get_tokenizer_path
from barlytics.llm.tables import (
    limit_arrow_batches,
    read_corpus_table,
    checkpoint_table,
)
from barlytics.sources.scratch import ScratchScope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.5 by a classifier trained on ``labels``. Keep all if there are no labels."""
    limit_arrow_batches(spark)
    return quality.filter_by_quality(
        docs, quality.fit_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a language in ``lang``.

    Keep all documents if ``lang`` contains no language labels.
    """
    limit_arrow_batches(spark)
    return languages.filter_by_language(docs, languages.fit_languages(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document is dropped, kept, or replicated with the same ID."""
    return mixing.replicate_documents(docs, sample_standard_mix(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning chunks with their token IDs, checksum and position in a sequence."""
    limit_arrow_batches(spark)
    return packing.pack_documents(docs, get_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet on shared storage.

    After each checkpoint, the previous checkpoint and the stage's intermediate tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchScope() as scratch:
        for stage_name, run_stage in STAGES:
            docs = checkpoint_table(run_stage(spark, docs, sf_dir), stage_name)
            scratch.keep_newest()
    return docs
