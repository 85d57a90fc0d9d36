"""Structured Streaming forms of the log and change jobs.

Micro-batches are added to folders named by batch id.  A batch replayed after a
restart adds its rows again; readers take each record once and the newest version of
a row that a later batch revised (new-visitor flags, window totals).
"""
