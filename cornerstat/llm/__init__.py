"""Preparing text corpora for training: filtering, deduplication, privacy, mixing."""
