"""Batch refresh pipelines: workbooks to bronze, bronze to silver, and silver to gold."""
