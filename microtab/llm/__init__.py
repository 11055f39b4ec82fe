"""Corpus preparation for language-model training data.

Each module holds one operator on text tables and the query that applies it
to a whole table of documents or pages:

- ``repeated_lines``: lines shared by many documents, dropped by keep bitmaps.
- ``repeated_passages``: long word passages that an earlier document has.
- ``exact_substrings``: long byte strings that occur twice anywhere.
- ``near_duplicates``: groups of documents with similar shingle sets.
- ``benchmark_overlap``: passages of test items found in documents.
- ``language_id``, ``toxicity``, ``quality_rules``: learned per-document verdicts.
- ``piece_codec``: text to sentence pieces and back.
- ``main_text``: article text of raw web pages.
- ``term_search``: the best documents for each search item.
- ``spelling_variants``: words that are one letter away from a more frequent one.
- ``secrets``: passwords, keys and tokens in texts.
"""
