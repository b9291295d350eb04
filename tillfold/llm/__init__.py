"""Prepare a text corpus for training a language model.

Each module defines one DataFrame-to-DataFrame operator, and ``plans`` applies them to a data directory.
Documents have ``doc_id`` and ``text`` columns. The rest of the library does not depend on this package.
"""
