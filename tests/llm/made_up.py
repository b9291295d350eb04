"""Helpers for building test corpora. All words, languages and documents are synthetic."""

import itertools
import random

from pyspark.sql import functions as F

from tests.made_up import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi ta ne ru so pe".split(),
    "bb": "sch ung ver üb ei zt ach gen".split(),
    "cc": "да не ли ко ми ра ту жи".split(),
    "dd": "xq wy qj fh jx yq vw hx".split(),
}
WORDS = {
    lang: [
        "".join(parts)
        for size in (1, 2, 3, 4)
        for parts in itertools.product(syllables, repeat=size)
    ]
    for lang, syllables in SYLLABLES.items()
}
_CUMULATIVE_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 3) for rank in range(len(WORDS["aa"])))
)


def generate_text(seed, length=80, lang="aa"):
    """Generate sentences whose word frequencies follow Zipf's law."""
    words = random.Random(seed).choices(
        WORDS[lang], cum_weights=_CUMULATIVE_WEIGHTS, k=length
    )
    return "\n".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, length, 11)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    records = [
        (doc_id, text, *(lang or ["aa"]), "web", None if text is None else len(text))
        for doc_id, text, *lang in rows
    ]
    return create_df(spark, records, DOCUMENTS_SCHEMA)


# Null, empty, blank, non-alphabetic and very long texts, a duplicate row, a null ID and a null language.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "?! 42 \x00 🙂"),
    (9005, generate_text("long", 60_000)),
    (9006, generate_text("twice")),
    (9006, generate_text("twice")),
    (None, generate_text("nameless")),
    (9007, generate_text("unlabelled"), None),
]


def with_conflicting_columns(docs, *names):
    """Add placeholder columns whose names conflict with those an operator creates."""
    return docs.withColumns({name: F.lit("mine") for name in names})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
