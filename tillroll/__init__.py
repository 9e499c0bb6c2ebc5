"""Clean retail transactions with Spark and publish the downstream tables and reports."""
