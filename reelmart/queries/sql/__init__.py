"""DuckDB SQL reference implementations that independently verify the built-in queries.

Each constant is named after a function in the matching module of the parent package, and the
tests compare their results. The SQL expects the raw tables to be registered as views with the same
names. It favours obvious correctness over scalability, using self-joins and unpartitioned windows.
"""
