"""Preparing text corpora for training language models: cleaning, deduplicating, scanning, mixing and encoding."""
