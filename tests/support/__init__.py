"""Synthetic tables, brute-force reference queries, and result comparison helpers."""
