import os
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from sidewise.llm import (
    embeddings,
    language,
    minhash,
    packing,
    perplexity,
    preferences,
    repetition,
    substrings,
)
from sidewise.operators.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df


def write_data_folder(spark, data_dir, rows, trusted_ids):
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels_df = make_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(doc_id, 1, 0) for doc_id in trusted_ids],
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_handles_its_injected_cases(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = {i: generate_text(rng, 300) for i in range(150)}
    passage = generate_text(rng, 60)
    # Synthetic spam, an exact duplicate, a near duplicate and two documents sharing a passage.
    injected_texts = {
        200: "BUY!! NOW$$ " * 100,
        201: clean_texts[0],
        202: clean_texts[1] + " ka lo",
    }
    injected_texts |= {
        doc_id: f"{generate_text(rng, 150)} {passage} {generate_text(rng, 150)}"
        for doc_id in (203, 204)
    }
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 3}", len(text))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    rows += [rows[5], (None, generate_text(rng, 50))] + [
        (300 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = write_data_folder(spark, tmp_path, rows, range(100))

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert not results or docs.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    filtered, deduplicated, stripped, mixed = (
        Counter(row.doc_id for row in result) for result in results[:4]
    )

    assert (
        filtered.keys() >= (clean_texts | injected_texts).keys() - {200}
        and 200 not in filtered
    )
    assert filtered - deduplicated == {201: 1, 202: 1, 5: 1}
    texts = {row.doc_id: row.text for row in results[2]}
    assert texts.items() >= clean_texts.items() and all(
        row.n_chars == len(row.text) for row in results[2]
    )
    assert all(
        len(injected_texts[doc_id]) - len(texts[doc_id])
        == pytest.approx(len(passage), abs=20)
        for doc_id in (203, 204)
    )
    assert mixed.keys() <= stripped.keys() and max(mixed.values()) == 2
    assert sum(row.n_chars for row in results[3]) == pytest.approx(
        1.5 * sum(map(len, texts.values())), rel=0.03
    )
    assert Counter(row.doc_id for row in results[4] if not row.start) == mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], []))
    assert packed_df.collect() == [] and "ids" in packed_df.columns


def test_task_code_unpickles_without_importing_package(tmp_path):
    task_objects = (
        repetition._measure_batches,
        minhash._sketch_batches,
        minhash.MinHashSettings(),
        embeddings._find_links_in_cell,
        embeddings.LshTables,
        perplexity._build_requests,
        perplexity._answers,
        preferences._tokenize,
        substrings._split_into_segments,
        substrings._search,
        packing._tokenize,
        packing.BroadcastTokenizer,
        language._identify_batches,
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'sidewise' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_objects),
        cwd=tmp_path,
        check=True,
    )


def test_operators_run_on_workers_without_package_installed(small_dir, tmp_path):
    repo_root = str(Path(corpus_pipeline.__file__).parent)
    script = f"import sys; sys.path.append({repo_root!r}); from tests.llm.bare_workers import main; main({small_dir!r})"
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=900
    )
