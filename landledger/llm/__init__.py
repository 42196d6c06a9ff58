"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, all operators follow these conventions:

- A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Null text is treated as an empty string. Texts are always processed in full.
- Extra columns pass through, regardless of name, unless an output column overwrites them.
- An empty input returns an empty DataFrame with the usual output schema.
"""
