"""Operators for preparing text corpora: counting, de-duplication, scoring, mixing and archiving."""
