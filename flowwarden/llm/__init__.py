"""LLM training data preparation: text extraction, filtering, deduplication, scanning and mixing.

Operators take and return DataFrames. ``queries`` applies each of them to a directory of tables. The rest of the
library does not depend on this package.
"""
