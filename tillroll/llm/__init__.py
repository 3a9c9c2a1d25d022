"""Preparing text for language-model training: filters, duplicate removal, tokenizing."""
