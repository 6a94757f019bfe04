import random
from collections import Counter

from sidewise.llm.repetition import (
    RepetitionThresholds,
    flag_repetition,
    measure_repetition,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_unique_text, words
from tests.support import collect_sorted_rows


def brute_force_repetition_stats(text, sizes):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if lines.index(line) < i]

    def find_repeated_positions(size):
        ngrams = [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]
        counts = Counter(ngrams)
        return {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(size)
        }

    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_positions(8)),
        "n_lines": len(lines),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in words(line)
        ),
        **{
            f"dup_{size}gram_chars": sum(
                len(tokens[i]) for i in find_repeated_positions(size)
            )
            for size in sizes
        },
    }


def test_repetition_stats_match_brute_force(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "a\n",
        "é#",
        "b\t",
        "longer-than-sixteen-bytes ",
        "\r\n",
        " ",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)
    ]
    texts += [
        generate_unique_text(1, 100_000) + "\n" + generate_unique_text(1, 100_000),
        "w " * 9,
        "w " * 8,
        "w " * 8,
    ]
    for row in measure_repetition(documents(spark, texts), [2, 5, 8, 10]).collect():
        assert row.asDict() == {
            "doc_id": row.doc_id,
            **brute_force_repetition_stats(texts[row.doc_id], [2, 5, 8, 10]),
        }


def test_rules_reject_violations_and_accept_values_at_threshold(spark):
    six_gram = "aa bb cc dd ee ff"
    nine_gram = "a b c d e f g h i"
    texts = [
        generate_unique_text(1, 20),
        generate_unique_text(2, 19),
        f"{nine_gram} {generate_unique_text(3, 42)} {nine_gram}",
        f"{nine_gram} {generate_unique_text(4, 41)} {nine_gram}",
        f"{six_gram} {generate_unique_text(5, 10)} {six_gram}",
        "\n".join(["-", generate_unique_text(6, 30), "-", "-"]),
        None,
    ]
    assert collect_sorted_rows(
        flag_repetition(documents(spark, texts)).select(
            "doc_id", "base_failed", "exceeded", "kept"
        )
    ) == [
        (0, False, [], True),
        (1, True, [], False),
        (2, False, [], True),
        (3, True, [], False),
        (4, False, ["dup_5gram_chars", "dup_6gram_chars"], False),
        (5, False, ["n_dup_lines"], False),
        (6, True, [], False),
    ]


def test_returns_one_row_per_input_row(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c")]
    flagged_df = flag_repetition(
        documents(spark, rows), RepetitionThresholds(min_words=2)
    )
    assert collect_sorted_rows(flagged_df.select("doc_id", "kept")) == [
        (1, True),
        (1, True),
        (None, False),
    ]
    assert flag_repetition(documents(spark, [])).collect() == []
