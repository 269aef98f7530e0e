"""Incremental jobs on Structured Streaming, with exactly-once outputs."""
from relata.streaming.ledger import BatchLedger

__all__ = [
    "BatchLedger",
    
]
