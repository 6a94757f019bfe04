"""Small synthetic corpora for the tests."""

import random
import re

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use for their output and intermediate results.
CLASHING_COLUMNS = [
    "id",
    "row",
    "size",
    "kept",
    "sources",
    "lot",
    "spans",
    "start",
    "version",
    "part",
    "key",
    "trusted",
    "host",
    "rule",
    "content",
    "original",
    "model",
    "language",
    "side",
    "pair",
    "score",
    "bucket",
    "count",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\x0bb\x0cc\u00a0d\u2003e",
    "\x00 \x00",
    "Ärzte 🤖 ｚ\n\nÄrzte 🤖 ｚ",
    "x" * 5_000,
]

SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti".split(),
    "bb": "brü dsch eck fär gst hoß".split(),
    "cc": "ça él ieu ont qui vô ré".split(),
}


def generate_text(rng, num_words, lang="aa"):
    """Generate random words of one to three syllables, favouring shorter words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    )


def generate_unique_text(seed, num_words):
    """Generate text from a vocabulary so large that different seeds are unlikely to share any words."""
    rng = random.Random(seed)
    return " ".join(f"{rng.getrandbits(24):x}" for _ in range(num_words))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(rows):
    return rows.selectExpr("*", *(f"'clash' AS {name}" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Build a documents DataFrame from tuples (trailing columns optional) or plain texts (IDs assigned from 0)."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
