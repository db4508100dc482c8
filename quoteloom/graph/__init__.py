"""Graph algorithms with currencies as nodes and markets as edges.

Iterative algorithms checkpoint to shared storage, so losing an executor costs at most one iteration.
"""
