"""Training data preparation for language models: cleaning, deduplicating, mixing and packing a corpus.

Nothing else in the library depends on this package. Its README describes the operators.
"""
