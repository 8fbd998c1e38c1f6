"""Text corpus preparation for language-model training: scoring, filtering, deduplication, mixing.

The operators read ``doc_id`` (an integer) and ``text`` from a DataFrame and ignore all other
columns, regardless of name. Null text is treated as an empty string. A word is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
