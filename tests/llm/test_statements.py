"""Check that corpus queries with exact results match their brute-force reference SQL."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from sidewise.llm import queries
from sidewise.operators.scratch import scratch_scope
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_unique_text
from tests.support import assert_matches_statement, make_df

QUERIES_WITH_STATEMENTS = [
    "repetition_rules",
    "near_duplicate_documents",
    "near_duplicate_embeddings",
    "repeated_substrings",
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    # Synthetic edge cases: duplicates, repetitive text and invalid vectors.
    text = generate_unique_text(1, 200)
    passage = "größer " + generate_unique_text(2, 80)
    texts = [
        text,
        text.upper(),
        f"{text} more",
        f"ä{passage}é",
        f"ö{passage}è",
        "la " * 300,
        "a line\n" * 30,
    ]
    doc_rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, text),
        (None, text),
        (3, generate_unique_text(3, 50)),
    ]

    base = np.random.default_rng(4).normal(size=8)
    vectors = [
        base.tolist(),
        (3 * base).tolist(),
        (base + 0.05).tolist(),
        (-base).tolist(),
        base[:4].tolist(),
    ]
    vectors += [
        None,
        [],
        [0.0] * 8,
        *([invalid_value, *base[1:]] for invalid_value in (None, math.nan, math.inf)),
    ]
    embedding_rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    embedding_rows += [
        embedding_rows[0],
        (None, vectors[0], 1),
        (50, vectors[0], None),
        (51, vectors[0], 2),
    ]

    data_dir = tmp_path_factory.mktemp("odd")
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<float>, label int", embedding_rows
    )
    pq.write_table(documents(spark, doc_rows).toArrow(), data_dir / "documents.parquet")
    pq.write_table(embeddings_df.toArrow(), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_reference_sql(request, spark, name, tables):
    data_dir = request.getfixturevalue(tables)
    with scratch_scope():
        assert_matches_statement(
            getattr(queries, name)(spark, data_dir), name, data_dir
        )
