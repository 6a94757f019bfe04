"""A job that runs every corpus operator on Python workers that do not have the library installed."""

from importlib.util import find_spec

from pyspark.sql.functions import col, lit

import corpus_pipeline
from sidewise.llm import queries, recipe
from sidewise.llm.conversations import audit_repairs, repair_conversations
from sidewise.llm.frames import MAX_BROADCAST_BYTES_KEY
from sidewise.llm.negatives import mine_hard_negatives
from sidewise.llm.preferences import format_preferences
from sidewise.llm.urls import classify_urls, train_url_classifier
from sidewise.llm.vocabulary import resolve_tokenizer_path
from sidewise.operators.concurrency import map_concurrently
from sidewise.session import get_session

BUILTIN_QUERIES = (
    queries.repetition_rules,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.perplexity_filter,
    queries.source_mix,
    queries.repeated_substrings,
    queries.packed_pieces,
    queries.document_languages,
    queries.licence_labels,
    corpus_pipeline.run,
)


def languages_in_shards(spark, folder):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "0")
    return queries.document_languages(session, folder)


def preferences(spark, folder):
    turns = recipe.read_table(spark, folder, "conversations")
    return format_preferences(
        turns, turns.filter("turn < 2"), resolve_tokenizer_path("byte_bpe_50k.json")
    )


def urls(spark, folder):
    pages = recipe.read_table(spark, folder, "pages")
    return classify_urls(
        pages,
        train_url_classifier(pages.withColumn("blocked", col("url").contains("net"))),
    )


def negatives(spark, folder):
    return mine_hard_negatives(
        recipe.read_table(spark, folder, "embeddings"), col("vec_id") < 9
    )


def repairs(spark, folder):
    turns = recipe.read_table(spark, folder, "conversations")
    long_conversation = turns.withColumn("conv_id", lit(-1))
    return audit_repairs(
        repair_conversations(turns.union(long_conversation).union(long_conversation))
    )


def main(folder):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = get_session("local[4]", settings)
    assert spark.sparkContext.parallelize(["sidewise"], 1).map(find_spec).collect() == [
        None
    ]

    jobs = (
        *BUILTIN_QUERIES,
        languages_in_shards,
        preferences,
        urls,
        negatives,
        repairs,
    )
    assert all(
        map_concurrently(spark, lambda job: job(spark, folder).toArrow().num_rows, jobs)
    )
