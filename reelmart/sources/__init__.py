"""Readers and writers for files, archives, stored tables and relational databases."""
