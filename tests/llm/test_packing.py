import base64
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillfold.llm.packing import (
    best_fit,
    pack_documents,
    pack_lengths,
    build_token_sequences,
    compute_training_costs,
)
from tillfold.llm.tokenizer import Tokenizer

# Synthetic vocabulary: all single bytes, plus BPE merges that an incorrect split would prevent or enable.
TOKENS = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"  ",
    b"\n ",
    b"'s",
    b"b ",
    b" \xc3",
]
TOKENIZER = Tokenizer(
    b"\n".join(
        b"%s %d" % (base64.b64encode(token), n) for n, token in enumerate(TOKENS)
    )
)


def reference_best_fit(chunks, costs):
    """Return each sequence's contents and length, using a linear scan of all sequences for each chunk."""
    sequences = []
    for next_idx, chunk in enumerate(chunks, 1):
        candidates = [
            sequence
            for sequence in sequences
            if sum(sequence[1]) + chunk <= sequence[0]
        ]
        if not candidates:
            fills = {
                n: chunk + sum(c for c in chunks[next_idx:] if c <= n - chunk)
                for n in costs
                if n >= chunk
            }
            sequences.append(
                (min(sorted(fills), key=lambda n: costs[n] / min(n, fills[n])), [])
            )
        min(
            candidates or sequences[-1:],
            key=lambda sequence: sequence[0] - sum(sequence[1]),
        )[1].append(chunk)
    return [
        (contents, min((n for n in sorted(costs) if n >= sum(contents)), key=costs.get))
        for _, contents in sequences
    ]


def run_best_fit(chunks, costs):
    sequence_ids, _, sizes = best_fit(chunks, costs)
    return [
        (np.array(chunks)[sequence_ids == i].tolist(), size)
        for i, size in enumerate(sizes)
    ]


@given(st.lists(st.integers(1, 32), max_size=40), st.tuples(*[st.integers(1, 50)] * 3))
def test_best_fit_matches_linear_scan(chunks, cost_values):
    chunks = sorted(chunks, reverse=True)
    costs = dict(zip((16, 8, 32), cost_values))
    assert run_best_fit(chunks, costs) == reference_best_fit(chunks, costs)


def test_selects_cheapest_length_and_shrinks_underfilled_sequences():
    assert run_best_fit([4, 4, 4, 4], {8: 10, 16: 17}) == [([4, 4, 4, 4], 16)]
    assert run_best_fit([4, 4, 4, 4], {8: 10, 16: 21}) == [([4, 4], 8), ([4, 4], 8)]
    assert run_best_fit([10, 7, 6], {8: 10, 16: 17}) == [([10, 6], 16), ([7], 8)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text("abs'é1.! \n ", max_size=15), max_size=5))
def test_per_word_token_counts_match_full_text_encoding(texts):
    array = pa.array(["cut off", *texts], pa.string())[1:]
    counts = [count for batch in TOKENIZER.count(array) for count in batch]
    assert counts == [len(tokens) for tokens in TOKENIZER.encode(array)]


def test_tokenizes_millions_of_consecutive_newlines():
    texts = pa.array(["\n" * 2_000_000 + "a"])
    assert (
        next(TOKENIZER.count(texts)) == len(next(TOKENIZER.encode(texts))) == 2_000_002
    )


def test_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, 1 + int(rng.lognormvariate(6, 1.2))) for doc_id in range(4000)]
    lengths_df = create_df(
        spark, [*rows, (-1, None), (-2, 0)], "doc_id bigint, n_tokens bigint"
    )
    packed, repartitioned = (
        collect_sorted_rows(
            pack_lengths(lengths_df.repartition(n), pieces_per_task=900)
        )
        for n in (1, 5)
    )
    assert packed == repartitioned
    end_offsets = Counter()
    sizes = {}
    tokens_per_doc = Counter()
    for doc_id, _, token_start, n_tokens, *_ in packed:
        assert token_start == tokens_per_doc[doc_id]
        tokens_per_doc[doc_id] += n_tokens
    for *_, n_tokens, sequence_id, offset, size in sorted(
        packed, key=lambda chunk: chunk[4:6]
    ):
        assert (
            offset == end_offsets[sequence_id]
            and offset + n_tokens <= sizes.setdefault(sequence_id, size) == size
        )
        end_offsets[sequence_id] += n_tokens
    assert tokens_per_doc == dict(rows)
    assert len(set(sizes.values())) >= 3 and end_offsets.total() > 0.99 * sum(
        sizes.values()
    )


def test_sequences_decode_to_original_documents(spark):
    texts = {n: generate_text(n, n % 9) for n in range(40)} | {40: "x" * 300}
    decoded_chunks = Counter()
    for row in build_token_sequences(
        create_documents_df(spark, texts.items()),
        TOKENIZER,
        compute_training_costs(64, 128),
    ).collect():
        assert len(row.tokens) <= row.sequence_length
        for doc_id, tokens in zip(row.doc_ids, np.split(row.tokens, row.offsets[1:])):
            decoded_chunks[
                doc_id, b"".join([*TOKENS, b"$"][token] for token in tokens).decode()
            ] += 1
    unsplit_docs = {(n, f"{texts[n]}$"): 1 for n in range(40)}
    assert decoded_chunks == unsplit_docs | {
        (40, "x" * 128): 2,
        (40, "x" * 44 + "$"): 1,
    }


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "n_tokens", "copy", "row", "group"
    )
    totals_df = (
        pack_documents(docs, TOKENIZER).groupBy("doc_id", "copy").sum("n_tokens")
    )
    sizes = map(
        len, TOKENIZER.encode(pa.array([text for _, text, *_ in EDGE_CASE_ROWS]))
    )
    expected = {(doc_id, 0): size for (doc_id, *_), size in zip(EDGE_CASE_ROWS, sizes)}
    assert {row[:2]: row[2] for row in collect_sorted_rows(totals_df)} == expected | {
        (9006, 1): expected[9006, 0]
    }
    assert expected[9001, 0] == expected[9002, 0] == 1


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, []), TOKENIZER).collect() == []
