import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.made_up import create_documents_df
from tillfold.llm.rows import bounded_sample, number_duplicates
from tillfold.llm.tasks import sum_arrays
from tillfold.llm.texts import TextBlock, bigram_keys, iter_text_blocks


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé9ж́ \n .—🙂\x00", max_size=12), min_size=1, max_size=5
    )
)
def test_word_keys_map_one_to_one_to_lowercased_words(texts):
    block = TextBlock(texts)
    words = block.words()
    expected = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()) for text in texts
    ]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    word_key_pairs = set(zip(sum(expected, []), words.keys))
    assert (
        len(word_key_pairs)
        == len({word for word, _ in word_key_pairs})
        == len(set(words.keys))
    )


def test_bigrams_are_ordered_and_do_not_cross_document_boundaries():
    keys = bigram_keys(TextBlock(["a b a", "", "b", "A, b"]).words())
    assert (keys == 0).tolist() == [False, False, True, True, False, True]
    assert keys[0] == keys[4] != keys[1]


def test_blocks_keep_texts_intact_and_replace_invalid_utf8():
    texts = pa.array([b"x " * 200_000, None, b"caf\xff x"])
    blocks = list(iter_text_blocks(texts))
    assert [block.texts for block in blocks] == [["x " * 200_000], ["", "caf� x"]]
    assert blocks[0].words().keys[-1] == blocks[1].words().keys[-1]


def test_arrays_are_summed_over_partitions(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 2500, minlength=2500)
            for batch in batches
        )

    assert (
        sum_arrays(spark.range(0, 10_000, 1, 7), compute_histogram, (50, 50)) == 4
    ).all()


def test_duplicates_of_skewed_id_are_numbered_across_slices(cramped):
    docs = create_documents_df(
        cramped, [(1, "same")] * 9 + [(2, "alone"), (None, "a"), (None, "b")]
    )
    expected = [
        (None, 0),
        (None, 1),
        *((1, duplicate_index) for duplicate_index in range(9)),
        (2, 0),
    ]
    assert collect_sorted_rows(number_duplicates(docs), "doc_id", "copy") == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "id < 5 AS rare")
    samples = [
        collect_sorted_rows(
            bounded_sample(docs.repartition(num_partitions), ["rare"], 40)
        )
        for num_partitions in (1, 6)
    ]
    assert samples[0] == samples[1]
    assert [
        sum(is_rare == stratum for _, is_rare, _ in samples[0])
        for stratum in (True, False)
    ] == [5, 40]
