"""Operators for preparing language-model training data: archives, filters, duplicates,
decontamination, tokens and text scores."""
