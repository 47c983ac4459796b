"""Operators for preparing language-model training data: extraction, filtering, de-duplication, scoring and encoding."""
