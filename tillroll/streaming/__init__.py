"""Structured Streaming jobs over the landing log and the upload folder.

Transactions can arrive days late and must still be counted, so no job drops rows behind a
watermark. State that must be retained indefinitely is therefore kept in partitioned tables rather
than in the state store, and each micro-batch is reduced before it is shuffled.

Every job takes an ``output_dir`` and a trigger interval ``every``. Without an interval, it
processes the available files and returns its table; rerunning it with the same folder picks up
only new files. With an interval such as ``"1 minute"``, it runs until stopped.
"""
