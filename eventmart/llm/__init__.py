"""Preparation of text corpora for training language models: filtering, deduplication,
extraction, archiving, mixing and tokenising, as Spark jobs over whole tables."""
