"""Preparing text corpora for language-model training: filtering, deduplication,
tokenizing, packing, chat formatting and web archives, each as Spark jobs."""
