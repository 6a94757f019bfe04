"""Predefined queries over the corpus tables. Each takes a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from sidewise.llm import recipe
from sidewise.llm.embeddings import EmbeddingSettings, near_duplicate_vectors
from sidewise.llm.frames import attach
from sidewise.llm.language import identify_language, train_language_model
from sidewise.llm.licences import scan_licences
from sidewise.llm.minhash import MinHashSettings, near_duplicates
from sidewise.llm.notices import MENTIONS
from sidewise.llm.quality import judge_quality
from sidewise.llm.recipe import read_table
from sidewise.llm.repetition import flag_repetition
from sidewise.llm.substrings import remove_duplicate_substrings


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    flagged = flag_repetition(read_table(spark, data_dir, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return flagged.select(
        *leading_columns,
        *(
            name
            for name in flagged.columns
            if name not in [*leading_columns, "exceeded"]
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mix = recipe.build_standard_mix(read_table(spark, data_dir, "documents"))
    quotas = mix.quotas.withColumn("sources", array("source"))
    return attach(mix.selection(), quotas, ["sources"]).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences, with a checksum of its token ids."""
    return recipe.to_boundary_records(
        recipe.pack_with_defaults(read_table(spark, data_dir, "documents"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinHashSettings(shingle_words=3, threshold=0.85),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), EmbeddingSettings(threshold=0.93)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in duplicate substrings of 400 bytes or more, and a hash of the remaining text.

    A fifty-word passage can be shorter than 400 bytes. To identify documents that share such passages,
    ``n_repeated`` counts the bytes in duplicates of 200 bytes or more, whether or not they were removed.
    """
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"),
        min_length=400,
        report_length=recipe.PASSAGE_BYTES,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        expr(
            "aggregate(reported, 0L, (sum, span) -> sum + span.end - span.start)"
        ).alias("n_repeated"),
    )


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and whether it meets its language's threshold."""
    return judge_quality(
        read_table(spark, data_dir, "documents"),
        recipe.read_trusted_ids(spark, data_dir),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and top score. The base columns count only plain mentions of the main licence families."""

    def concat_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    mentions = F.filter(
        "matches",
        lambda match: match["template"].isin([template.name for template in MENTIONS]),
    )
    return scan_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["word"]).alias("first_word"),
        array_max(mentions["word"]).alias("last_word"),
        concat_labels(mentions).alias("base_labels"),
        concat_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )
