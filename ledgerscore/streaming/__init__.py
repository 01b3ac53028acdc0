"""Continuously maintained wallet scores over a ledger that arrives as a stream."""
