"""Operators for preparing language-model training text: filters, deduplication, decontamination, scoring, encoding."""
