"""English and Serbian labels and templates, as expressions over a ``lang`` column."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfold.functions.stock_wordings import DEFAULT_TRANSLATIONS

ENGLISH, SERBIAN = LANGUAGES = ("en", "sr")


def resolve_language(requested_lang: Column) -> Column:
    """Resolve to Serbian on an exact language code match, otherwise default to English."""
    return F.when(requested_lang == SERBIAN, SERBIAN).otherwise(ENGLISH)


@dataclass(frozen=True)
class Wordings:
    """Translations by key and language. Missing entries fall back to English, then to the key itself."""

    texts: Mapping[tuple[str, str], str]

    @classmethod
    def stock(cls) -> "Wordings":
        """Return the library's default, brand-neutral translations."""
        return cls(
            {
                (key, lang): text
                for key, texts in DEFAULT_TRANSLATIONS.items()
                for lang, text in zip(LANGUAGES, texts)
            }
        )

    @classmethod
    def from_table(cls, translations_df: DataFrame) -> "Wordings":
        """Load a chain's translations from a table with one row per ``text_key`` and ``lang``.

        Only the keys and languages that the library uses are collected: a few dozen rows at most.
        Use ``resolve_translations`` to include the other keys.
        """
        is_used = F.col("text_key").isin(*DEFAULT_TRANSLATIONS) & F.col("lang").isin(
            *LANGUAGES
        )
        return cls(
            {
                (row.text_key, row.lang): row.wording
                for row in translations_df.filter(is_used).collect()
            }
        )

    def text(self, key: str, **placeholders: Column) -> Column:
        """Render the key's template in each row's language, substituting ``{name}`` placeholders.

        Substitution is not recursive, and placeholders with a missing or null value are left unchanged.
        """
        english = self.texts.get((key, ENGLISH), key)
        serbian = self.texts.get((key, SERBIAN), english)
        if serbian == english:
            return _render_template(english, placeholders)
        is_serbian = F.expr(f"lang = '{SERBIAN}'")
        return F.when(is_serbian, _render_template(serbian, placeholders)).otherwise(
            _render_template(english, placeholders)
        )

    def text_for(
        self, prefix: str, code_col: str, codes: Iterable, **placeholders: Column
    ) -> Column:
        """Render the key ``<prefix>_<code>`` with ``text``, reading each row's code from ``code_col``.

        Codes not listed in ``codes`` are returned in upper case.
        """
        cases = (
            F.when(
                F.col(code_col) == code, self.text(f"{prefix}_{code}", **placeholders)
            )
            for code in codes
        )
        return F.coalesce(*cases, F.upper(F.col(code_col).cast("string")))


def resolve_translations(translations_df: DataFrame) -> DataFrame:
    """Return the ``wording`` per ``lang`` for every key in the table or the defaults, with fallbacks applied."""
    default_keys_df = translations_df.sparkSession.range(1).select(
        F.explode(F.lit(list(DEFAULT_TRANSLATIONS))).alias("text_key")
    )
    combined_df = translations_df.unionByName(default_keys_df, allowMissingColumns=True)
    pivoted_df = (
        combined_df.groupBy("text_key")
        .pivot("lang", list(LANGUAGES))
        .agg(F.max("wording"))
    )
    resolved_df = pivoted_df.withColumns(
        {lang: F.coalesce(lang, ENGLISH, "text_key") for lang in LANGUAGES}
    )
    return resolved_df.unpivot("text_key", list(LANGUAGES), "lang", "wording")


def _render_template(template: str, placeholders: Mapping[str, Column]) -> Column:
    parts = []
    for index, part in enumerate(re.split(r"(\{\w+\})", template)):
        value = placeholders.get(part[1:-1]) if index % 2 else None
        parts.append(F.lit(part) if value is None else F.coalesce(value, F.lit(part)))
    return F.concat(*parts)
