"""Models trained on the transactions.

Each model holds out part of the data and returns actual values alongside its predictions, so its
accuracy can be evaluated directly from its output.
"""
