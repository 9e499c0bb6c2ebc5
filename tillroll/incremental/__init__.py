"""Incrementally update tables from new arrivals and change logs.

Each loader exposes an ``apply`` method that takes a DataFrame and a batch ID. ``LoadJournal`` calls
it for scheduled loads, and Structured Streaming's ``foreachBatch`` calls it for streaming loads.
"""
