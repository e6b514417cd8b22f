"""Restartable batch jobs that read and validate their inputs, then publish tables or reports."""
