"""Reusable DataFrame operators: latest-per-key, sequences, ranking, ordering, sets."""
