"""Dashboard pages and sales analytics.

Each report is a function of a silver DataFrame, paired with a job that takes ``(spark, data_dir)``.
``data_dir`` contains either the landed feeds or the tables published by a refresh.
"""
