"""Frequent itemset and sequential pattern mining."""
