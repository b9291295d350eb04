"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Documents are split only if they exceed the maximum sequence length. Pieces are processed longest
first, and each is assigned to the open sequence, of any length, that it fits most tightly. If it fits
none, a new sequence is opened at the length with the lowest expected cost per token. Finally, each
sequence is downsized to the cheapest length that holds its contents.
"""

import bisect
import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfold.llm.rows import number_duplicates
from tillfold.llm.tasks import Columns, map_groups, with_computed_columns
from tillfold.llm.tokenizer import Tokenizer
from tillfold.operators.joins import null_safe_join
from tillfold.operators.staging import stage_and_measure

PIECES_PER_TASK = 20_000

_PIECE_KEY = ("doc_id", "copy", "token_start")


def compute_training_costs(
    *lengths: int, overhead: int = 128, model_width: int = 4096
) -> dict[int, float]:
    """Return the cost of each sequence length in tokens: fixed overhead plus token and attention costs."""
    return {
        length: overhead + length * (1 + length / (6 * model_width))
        for length in lengths
    }


DEFAULT_COSTS = compute_training_costs(512, 1024, 2048, 4096, 8192)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Count the tokens in each full ``text`` and pack them. See ``pack_lengths`` for the output schema.

    Every document ends with an end-of-text token, so a null or empty text counts as one token.
    """

    def count_tokens(texts: pa.Array) -> Iterator[Columns]:
        return ({"n_tokens": counts} for counts in tokenizer.count(texts))

    lengths = with_computed_columns(
        docs.select("doc_id", "text"), count_tokens, "n_tokens long", "text"
    )
    return pack_lengths(lengths, costs, pieces_per_task)


def pack_lengths(
    lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Assign documents to sequences by ``n_tokens``. ``costs`` maps each allowed length to its cost.

    Returns one row per piece: ``doc_id``, ``copy``, the ``token_start`` within the document,
    ``n_tokens``, ``sequence_id``, the ``offset`` within that sequence and its ``sequence_length``.
    Pieces are hash-partitioned into groups of about ``pieces_per_task``, each with a representative
    length distribution, and the groups are packed independently.

    Pieces of equal length are ordered by ``doc_id``, and ties in fit go to the earlier sequence. Rows
    with a duplicate ``doc_id``, including null, are all packed and distinguished by ``copy``. Documents
    with a zero or null token count produce no pieces. Other columns are ignored.
    """
    max_length = max(costs)
    doc_lengths = lengths.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS total"
    )
    staged, piece_count = stage_and_measure(
        doc_lengths, F.sum(F.ceil(F.col("total") / max_length))
    )
    pieces = (
        # Filter after staging; otherwise Spark would compute the token counts twice.
        number_duplicates(staged.filter("total > 0"))
        .withColumn(
            "token_start", F.expr(f"explode(sequence(0, row.total - 1, {max_length}))")
        )
        .withColumn(
            "n_tokens", F.expr(f"int(least(row.total - token_start, {max_length}))")
        )
    )
    return _assign_sequences(pieces, piece_count or 0, costs, pieces_per_task)


def build_token_sequences(
    docs: DataFrame, tokenizer: Tokenizer, costs: Mapping[int, float] = DEFAULT_COSTS
) -> DataFrame:
    """Return the packed sequences with ``sequence_id``, ``sequence_length`` and unpadded ``tokens``.

    ``doc_ids`` and ``offsets`` mark the document boundaries for the attention mask.
    """
    max_length = max(costs)

    def tokenize_and_split(texts: pa.Array) -> Iterator[Columns]:
        encoded = tokenizer.encode(texts)
        yield {
            "pieces": [
                np.split(tokens, range(max_length, len(tokens), max_length))
                for tokens in encoded
            ]
        }

    texts = number_duplicates(docs.select("doc_id", "text"))
    pieces = (
        with_computed_columns(
            texts, tokenize_and_split, "pieces array<array<int>>", "row.text"
        )
        .selectExpr(
            "bigint(doc_id) AS doc_id", "copy", "posexplode(pieces) AS (piece, tokens)"
        )
        .withColumns(
            {
                "token_start": F.col("piece").cast("long") * max_length,
                "n_tokens": F.size("tokens"),
            }
        )
    )
    pieces, piece_count = stage_and_measure(pieces, F.count("*"))
    assigned = null_safe_join(
        _assign_sequences(pieces, piece_count, costs, PIECES_PER_TASK),
        pieces,
        _PIECE_KEY,
    )
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, tokens))) AS pieces"
    )
    sequence_cols = "sequence_id", "sequence_length"
    return (
        assigned.groupBy(*sequence_cols)
        .agg(sorted_pieces)
        .selectExpr(
            *sequence_cols,
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "flatten(pieces.tokens) AS tokens",
        )
    )


def best_fit(
    piece_lengths: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's sequence and offset, and each sequence's length. Input must be sorted descending."""
    ascending = piece_lengths[::-1]
    prefix_sums = np.cumsum([0, *ascending]).tolist()
    allowed_lengths = sorted(costs)

    def choose_sequence_length(piece_length: int, num_remaining: int) -> int:
        def cost_per_token(length: int) -> float:
            fill_tokens = prefix_sums[
                bisect.bisect_right(ascending, length - piece_length, hi=num_remaining)
            ]
            return costs[length] / min(length, piece_length + fill_tokens)

        return min(
            (length for length in allowed_lengths if length >= piece_length),
            key=cost_per_token,
        )

    open_sequences: list[tuple[int, int]] = []
    used_tokens, sequence_ids, offsets = [], [], []
    for num_processed, piece_length in enumerate(piece_lengths, 1):
        best_index = bisect.bisect_left(open_sequences, (piece_length, 0))
        if best_index < len(open_sequences):
            capacity, sequence_id = open_sequences.pop(best_index)
        else:
            capacity = choose_sequence_length(
                piece_length, len(piece_lengths) - num_processed
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += piece_length
        if capacity > piece_length:
            bisect.insort(open_sequences, (capacity - piece_length, sequence_id))
    sizes = [
        min((length for length in allowed_lengths if length >= used), key=costs.get)
        for used in used_tokens
    ]
    return (
        np.array(sequence_ids, np.int64),
        np.array(offsets, np.int32),
        np.array(sizes, np.int32),
    )


def _assign_sequences(
    pieces: DataFrame,
    piece_count: int,
    costs: Mapping[int, float],
    pieces_per_task: int,
) -> DataFrame:
    num_groups = max(1, math.ceil(piece_count / pieces_per_task))

    def pack_group(group: pa.Table) -> Columns:
        group = group.sort_by(
            [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_KEY)]
        )
        local_ids, offsets, sizes = best_fit(group["n_tokens"].to_pylist(), costs)
        global_ids = local_ids * num_groups + group["group"][0].as_py()
        assignments = {
            "sequence_id": global_ids,
            "offset": offsets,
            "sequence_length": sizes[local_ids],
        }
        return {name: group[name] for name in (*_PIECE_KEY, "n_tokens")} | assignments

    bucketed = pieces.select(
        *_PIECE_KEY,
        "n_tokens",
        F.pmod(F.xxhash64(*_PIECE_KEY), num_groups).alias("group"),
    )
    schema = "doc_id long, copy long, token_start long, n_tokens int, sequence_id long, offset int"
    return map_groups(bucketed, "group", pack_group, f"{schema}, sequence_length int")
