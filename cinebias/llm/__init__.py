"""Operators that clean, deduplicate, score and tokenise text corpora on Spark."""
