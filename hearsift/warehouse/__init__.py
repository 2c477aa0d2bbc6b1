"""Table storage: atomic writes, setup, quarantine and the run log."""

from hearsift.warehouse.snapshot import Snapshot
from hearsift.warehouse.transaction import Transaction, Written

__all__ = ["Snapshot", "Transaction", "Written"]
