"""Tests for benchmark decontamination, using synthetic items and paraphrases injected into documents."""

import random

import numpy as np
import regex
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillfold.llm.decontamination import (
    LeakCriteria,
    BenchmarkItem,
    ShortItemIndex,
    drop_contaminated,
    find_leaks,
)
from tillfold.llm.latent_space import (
    PASSAGE_WORDS,
    Vocabulary,
    split_passages,
    fit_latent_space,
)
from tillfold.llm.plans import benchmark_leaks, read_corpus_table
from tillfold.llm.texts import TextBlock

BENCHMARK_ITEMS = [generate_text(f"item {number}", 40) for number in range(150)]
SHORT_LISTS = st.lists(st.integers(1, 3), min_size=1, max_size=70)


def create_benchmark_df(spark, texts=BENCHMARK_ITEMS):
    return create_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def make_contaminated_text(seed, passage, before=100):
    return f"{generate_text(f'before {seed}', before)} {passage} {generate_text(f'after {seed}', 60)}"


def replace_words(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


@given(SHORT_LISTS, SHORT_LISTS, st.integers(1, 7))
def test_lcs_and_ngram_overlap_match_naive_implementation(item, words, ngram_size):
    row, lcs_lengths = [0] * (len(item) + 1), []
    for word in words:
        prev_row, row = row, [0]
        for i, item_word in enumerate(item):
            row.append(
                prev_row[i] + 1 if item_word == word else max(row[-1], prev_row[i + 1])
            )
        lcs_lengths.append(row[-1])
    assert BenchmarkItem(item, []).common_lengths(words) == lcs_lengths
    ngrams = [
        set(zip(*(tokens[offset:] for offset in range(ngram_size))))
        for tokens in (item, words)
    ]
    assert BenchmarkItem(item, []).has_run(words, ngram_size) == bool(
        ngrams[0] & ngrams[1]
    )


def test_passages_cover_every_word_of_a_long_text():
    texts = [
        np.outer(np.arange(1, size + 1), [1, 0]).astype(np.int32)
        for size in (5, 0, 70_001)
    ]
    seen = [set(), set(), set()]
    for batch in split_passages(texts):
        for text_idx, start, terms in zip(
            batch.texts, batch.starts, np.split(batch.terms, batch.sizes.cumsum())
        ):
            assert (
                terms.tolist()
                == texts[text_idx][start : start + PASSAGE_WORDS, 0].tolist()
            )
            seen[text_idx].update(terms.tolist())
    assert [len(terms) for terms in seen] == [5, 0, 70_001]


def test_low_rank_decomposition_matches_exact_svd(spark):
    queries = [generate_text(n, 20) for n in range(4)]
    texts = [generate_text(n % 9, 25) for n in range(90)]
    vocabulary = Vocabulary(queries)
    corpus = vocabulary.encode_documents(
        create_documents_df(spark, list(enumerate(texts))).repartition(3)
    )
    space = fit_latent_space(
        corpus, vocabulary.encode(TextBlock(queries)), vocabulary.size, rank=6
    )
    matrix = np.zeros((94, vocabulary.size))
    for row, terms in zip(matrix, vocabulary.encode(TextBlock(texts + queries))):
        row[terms[terms > 0]] = 1
    matrix *= np.log(95 / (1 + matrix.sum(axis=0))) + 1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[90:] *= space.query_weight**0.5
    _, singular_values, axes = np.linalg.svd(matrix)
    np.testing.assert_allclose(space.singular_values, singular_values[:6], rtol=1e-3)
    np.testing.assert_allclose(np.abs(np.diag(axes[:6] @ space.axes)), 1, atol=1e-3)


def test_sample_corpus_leaks_match_brute_force_search(spark, data_root):
    def load_normalized_texts(table_name):
        rows = read_corpus_table(spark, f"{data_root}/sf0.01", table_name).collect()
        return {
            row[0]: f" {' '.join(regex.findall('[[:alnum:]]+', row.text.lower()))} "
            for row in rows
        }

    docs = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    expected = sorted(
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    )
    assert len(expected) > 10
    assert (
        collect_sorted_rows(
            benchmark_leaks(spark, f"{data_root}/sf0.01"), "doc_id", "item_id"
        )
        == expected
    )


def test_detects_paraphrases_at_every_offset_without_false_positives(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            make_contaminated_text(
                n,
                replace_words(BENCHMARK_ITEMS[n], rng.sample(range(40), 10)),
                before=n,
            ),
        )
        for n in range(150)
    ]
    docs = create_documents_df(
        spark, rows + [(n, generate_text(n, 300)) for n in range(150, 500)]
    )
    assert collect_sorted_rows(
        find_leaks(docs, create_benchmark_df(spark)), "doc_id", "item_id"
    ) == [(n, n) for n in range(150)]


def test_leak_criteria_at_threshold_boundaries(spark):
    item = " ".join(f"w{i}" for i in range(20))
    long_item = " ".join(f"v{i}" for i in range(60))
    passages = [
        item.upper().replace(" ", ",\n"),
        replace_words(item, range(1, 18, 3)),
        replace_words(item, range(0, 20, 3)),
        replace_words(item, range(1, 20, 2)) + " so it is forty two",
        replace_words(item, [0, *range(1, 20, 2)]) + " so it is forty two",
        " ".join(long_item.split()[20:33]),
        " ".join(long_item.split()[20:32]),
    ]
    docs = create_documents_df(
        spark,
        [(n, make_contaminated_text(n, passage)) for n, passage in enumerate(passages)],
    )
    rows = [(1, item, "Forty-two"), (2, long_item, None)]
    items = create_df(spark, rows, "item_id bigint, text string, answer string")
    assert collect_sorted_rows(
        find_leaks(docs, items),
        "doc_id",
        "kind",
        "lcs_share",
        "first_word",
        "last_word",
    ) == [
        (0, "verbatim", 1.0, 100, 119),
        (1, "paraphrase", 0.7, 100, 119),
        (3, "answer", 0.5, 100, 118),
        (5, "excerpt", 13 / 60, 100, 112),
    ]


def test_ignores_scattered_words_and_suffix_only_matches(spark):
    short_item = [f"w{i}" for i in range(6)]
    longer_item = [f"v{i}" for i in range(9)]
    passages = [
        " far from the ".join(short_item),
        " and ".join(short_item),
        " ".join(longer_item[4:]),
        " ".join(longer_item[2:]),
        f"w0 {generate_text('between', 15)} {' '.join(short_item[1:])}",
    ]
    docs = create_documents_df(
        spark,
        [(n, make_contaminated_text(n, passage)) for n, passage in enumerate(passages)],
    )
    leaks = find_leaks(
        docs, create_benchmark_df(spark, [" ".join(short_item), " ".join(longer_item)])
    )
    assert collect_sorted_rows(
        leaks, "doc_id", "lcs_share", "first_word", "last_word"
    ) == [
        (1, 1.0, 100, 110),
        (3, 7 / 9, 100, 106),
        (4, 5 / 6, 116, 120),
    ]


def test_detects_all_consecutive_short_items(spark):
    short_items = [generate_text(f"short {n}", 6 + n % 9) for n in range(300)]
    rows = [
        (doc_id, make_contaminated_text(doc_id, " ".join(short_items[doc_id::10])))
        for doc_id in range(10)
    ]
    docs = create_documents_df(
        spark, rows + [(n, generate_text(n, 300)) for n in range(10, 100)]
    )
    leaks = find_leaks(
        docs, create_benchmark_df(spark, short_items + BENCHMARK_ITEMS)
    ).filter("kind = 'verbatim'")
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == sorted(
        (n % 10, n) for n in range(300)
    )


def test_short_item_index_has_no_false_negatives():
    rng, leak_count = np.random.default_rng(0), 0
    for size in [*range(1, PASSAGE_WORDS)] * 20:
        item = BenchmarkItem(rng.integers(1, 40, size).tolist(), [], closing_words=5)
        masked_words = np.where(rng.random(size) < 0.7, item.words, 0)
        words = np.insert(
            masked_words, rng.integers(size, size=rng.integers(size + 1)), 0
        )
        if item.check(words.tolist(), 0, 1.0, LeakCriteria()):
            leak_count += 1
            document = np.append(np.zeros(2**14 - size // 2, int), words)[:, None]
            assert ShortItemIndex([item], rng.random(40), LeakCriteria()).places(
                [document]
            )
    assert leak_count > 200


def test_suffix_match_requires_half_of_preceding_words():
    item = BenchmarkItem(list(range(1, 26)), [], closing_words=5)
    masked_words = [word if word % 2 or word > 20 else 0 for word in item.words]
    assert item.check(masked_words, 0, 1.0, LeakCriteria()).kind == "answer"
    assert item.check(masked_words[1:], 0, 1.0, LeakCriteria()) is None


def test_detects_high_frequency_item_across_blocks(cramped):
    rows = [
        (
            n,
            make_contaminated_text(
                n, BENCHMARK_ITEMS[7] if n % 3 == 0 else BENCHMARK_ITEMS[30] * (n == 1)
            ),
        )
        for n in range(150)
    ]
    leaks = find_leaks(
        create_documents_df(cramped, rows),
        create_benchmark_df(cramped, BENCHMARK_ITEMS[:40]),
        block_characters=6000,
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == sorted(
        [(1, 30), *((n, 7) for n in range(0, 150, 3))]
    )


def test_detects_very_long_item(spark):
    item = generate_text("long item", 8000)
    docs = create_documents_df(
        spark, [(1, make_contaminated_text(1, item)), (2, generate_text(2, 9000))]
    )
    leaks = find_leaks(docs, create_benchmark_df(spark, [item]))
    assert collect_sorted_rows(leaks, "doc_id", "kind", "first_word", "last_word") == [
        (1, "verbatim", 100, 8099)
    ]


def test_handles_edge_case_rows(spark):
    contaminated = [
        (1, make_contaminated_text(1, BENCHMARK_ITEMS[0], before=60_000)),
        (2, BENCHMARK_ITEMS[1]),
        (2, BENCHMARK_ITEMS[1]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + contaminated),
        "terms",
        "item_id",
        "kind",
    )
    items = [
        (0, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, BENCHMARK_ITEMS[0]),
    ]
    items = with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string"), "doc_id", "block"
    )
    assert collect_sorted_rows(find_leaks(docs, items), "doc_id", "item_id") == [
        (1, 0),
        (1, 5),
        (2, None),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id IS NULL OR doc_id > 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_leaks(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS[:1])
    ).isEmpty()
    assert find_leaks(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).isEmpty()
