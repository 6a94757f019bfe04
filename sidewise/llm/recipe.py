"""Default settings and helpers shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from sidewise.llm.mixing import MixPlan, MixSettings, mix_sources
from sidewise.llm.packing import pack_documents
from sidewise.llm.urls import ALLOW, BLOCK, UrlRule
from sidewise.llm.vocabulary import resolve_tokenizer_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2)

# Much shorter than a fifty-word passage, but much longer than a common phrase.
PASSAGE_BYTES = 200

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality and non-toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic = 0")
        .select("doc_id")
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix of 1.5x the corpus size, capped at two epochs. Source weights cycle through 3, 1, 2 in name order."""
    return mix_sources(
        docs, lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))), MIX_SETTINGS
    )


def pack_with_defaults(docs: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences and return the packed pieces."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )


def to_boundary_records(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the boundary columns of packed pieces, with a checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_offset",
    ]
    return pieces.select(*columns, *extra_columns)
