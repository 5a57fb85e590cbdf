"""Operators for preparing language-model training data: filters, near-duplicate
removal, decontamination, packing, web archives, scoring and vector search."""
