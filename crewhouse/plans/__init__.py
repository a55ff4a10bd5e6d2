"""Idempotent batch jobs. Each applies operators to warehouse tables and takes its run date as an argument."""
