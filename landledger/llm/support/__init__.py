"""Corpus operator utilities: tokenization, Arrow batches, shuffles and connected components."""
