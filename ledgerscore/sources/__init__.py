"""Readers and writers: declared schemas, ledgers, model tables and score sinks."""
