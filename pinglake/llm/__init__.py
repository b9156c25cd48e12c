"""Preparing text corpora for language-model training: quality rules, near
duplicates, decontamination, mixing, token files and related operators."""
