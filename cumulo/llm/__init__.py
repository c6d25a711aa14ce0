"""Preparing text corpora for language models: filtering, de-duplication,
token counting, packing, chat formatting and nearest-neighbour search."""
