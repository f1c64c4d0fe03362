"""LLM training data preparation: archives, filtering, scoring, tokenization and sequence packing.

The rest of the library doesn't depend on this package.
"""
