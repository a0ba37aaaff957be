"""Intermediate tables in the shared folder: they cut lineage and outlive lost executors."""

from lexicount.session import written as settled

__all__ = ["settled"]
