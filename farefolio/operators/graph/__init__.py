"""Graph algorithms implemented as iterative joins on an edge table with ``src`` and ``dst`` columns.

Every loop checkpoints its state to shared storage. This truncates the query plan and limits
recomputation after an executor failure to the current iteration.
"""
