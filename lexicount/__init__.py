"""Word statistics over large text corpora on Spark: tokenise, classify, count, merge, write."""

from lexicount.session import build_session, fresh_dir, shared_dir

__all__ = ["build_session", "fresh_dir", "shared_dir"]
