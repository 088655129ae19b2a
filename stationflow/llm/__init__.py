"""Preparing text for language-model training: scoring, filtering, linking and packing documents."""
