"""Operators for preparing language-model training data: search, scoring, mixing, filtering,
deduplication, tokenization and conversation building, each over whole Spark tables."""
