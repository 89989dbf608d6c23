"""Preparing text corpora for language-model training: filtering, deduplication, decontamination, packing and scoring."""
