"""Readers and writers: input tables, landing files, lineage and incremental loads."""
