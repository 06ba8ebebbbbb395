"""Preparing text corpora for language-model training: deduplication, filtering,
extraction, tokenizing, packing and storage, each as Spark jobs over whole tables."""
