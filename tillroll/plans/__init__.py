"""Ingest, validation, the sales-line build, member merges and incremental
loads: the plans that write the tables the analyses read."""
