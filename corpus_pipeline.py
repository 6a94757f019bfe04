"""Five-stage pipeline of ``sidewise.llm`` operators that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's documents and the data directory. All but the last return
the ``documents`` schema. Every stage returns empty output for empty input and drops any extra input columns,
regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sidewise.llm import recipe
from sidewise.llm.frames import trigger_executor_gc
from sidewise.llm.minhash import drop_near_duplicates
from sidewise.llm.quality import drop_low_quality
from sidewise.llm.substrings import strip_duplicate_substrings
from sidewise.operators.scratch import create_scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on the trusted documents.

    Null and empty texts are also dropped, and very long texts are scored in full. Rows exactly at the threshold,
    with a null id or in a language with no model are kept. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), recipe.read_trusted_ids(spark, sf_dir)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates (at least 80% overlap in five-word shingles).

    Null and empty texts and rows with a null id never count as near-duplicates and are kept. Very long texts
    are compared in full. Duplicate rows are reduced to one.
    """
    trigger_executor_gc(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages, drop documents made up of them, and recompute ``n_chars``.

    Every occurrence is removed, so no tie-breaking is needed, and duplicate rows at least one passage long are
    dropped. Null and empty texts are unchanged, null ids get no special handling, and very long texts are
    searched in chunks.
    """
    trigger_executor_gc(spark)
    return strip_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), recipe.PASSAGE_BYTES
    ).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights, in a seeded order.

    Each document appears at most twice and keeps its id. A null source is treated as a regular source, and
    null and empty texts have zero weight. A very long text is included in full or not at all, and is included
    on a tie. Duplicate rows are included or excluded together.
    """
    return recipe.build_standard_mix(docs.select(*DOCUMENT_COLUMNS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return each document segment with its position and token ids.

    A null or empty text yields only the end-of-document token, and a very long text spans many sequences.
    Row order is preserved, so no tie-breaking is needed, and duplicate rows are each packed.
    """
    trigger_executor_gc(spark)
    return recipe.to_boundary_records(recipe.pack_with_defaults(docs), "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory.

    Each stage's output is written as Parquet to the shared directory and read back. The stage's
    scratch tables and the previous stage's output are cleaned up once the write finishes.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(output_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(output_dir.path)
        previous_dir = output_dir
    return docs
