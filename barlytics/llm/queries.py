"""Predefined corpus queries taking ``(spark, data_dir)``. Each runs an operator on a full table with standard settings."""

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import languages, licenses, mixing, packing, quality
from barlytics.llm.jaccard.join import find_similar_components
from barlytics.llm.jaccard.signatures import SimilaritySettings
from barlytics.llm.likelihood import score_texts
from barlytics.llm.pieces.coding import decode_pieces, encode_pieces
from barlytics.llm.ppm import fit_ppm
from barlytics.llm.sharding import shard_rows
from barlytics.llm.tables import limit_arrow_batches, read_corpus_table
from barlytics.llm.unigrams import fit_unigrams
from barlytics.llm.vector_search import find_nearest_vectors

N_SHARDS = 16


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level tokenizer path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def sample_standard_mix(docs: DataFrame) -> DataFrame:
    """Sample 150% of the total word count, with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, (3, 1, 2))
    return mixing.sample_copy_counts(
        sizes,
        mixing.compute_source_targets(sizes, weights, total_share=1.5, max_repeats=2),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's position and a checksum of its ids."""
    pieces = packing.split_into_pieces(
        _read_documents(spark, data_dir), get_tokenizer_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return find_similar_components(
        _read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=4, threshold=Fraction(85, 100)),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every hundredth embedding, with Euclidean distance as ``score``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0)
    ).withColumnRenamed("distance", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=4)
    predicted = languages.identify_languages(
        docs, languages.fit_languages(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license declared by each document, or ``unknown``."""
    docs = _read_documents(spark, data_dir)
    return licenses.scan_licenses(docs, licenses.fit_licenses(docs))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under the PPM (``score``) and word unigram (``base_score``) models.

    One seventh of the documents are held out of training for both models.
    """
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, n_folds=7)
    unigrams = fit_unigrams(docs.filter(~held_out))
    return score_texts(
        docs, {"words": unigrams, "bytes": fit_ppm(docs.filter(~held_out))}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.n_events").alias("n_tokens"),
        F.col("words.n_seen").alias("n_known"),
        F.lit(unigrams.n_tokens).cast("long").alias("train_tokens"),
        F.col("words.log_prob").alias("base_score"),
        F.col("bytes.log_prob").alias("score"),
        (-F.col("bytes.log_prob") * F.log2(F.lit(10)) / F.col("bytes.n_events")).alias(
            "bits_per_byte"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, along with its source's size and target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    sampled_docs = sample_standard_mix(_read_documents(spark, data_dir))
    return sampled_docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each document's position, size and checksum in 16 shuffled shards balanced by row count."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_rows(manifest, N_SHARDS).select(
        *manifest.columns, strategy, "shard", "slot", grown_shard
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and label. A third of the labels are held out to measure accuracy."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, n_folds=3)
    model = quality.fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's SentencePiece ids (including EOS) and of the decoded text.

    ``spanned_bytes`` is the number of bytes of the original text covered by the piece spans.
    """
    model_path = get_piece_model_path()
    return encode_pieces(
        _read_documents(spark, data_dir), model_path, add_end=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_pieces(F.col("ids"), model_path), 256).alias("decoded_sha256"),
        (F.element_at("ends", -1) - F.element_at("starts", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
