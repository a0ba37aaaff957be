"""Preparing training text at scale: filters, deduplication, scans, mixing and token ids."""
