"""Preparing text for training language models: filtering, deduplication,
decontamination, redaction, chat formatting and packing."""
