"""Outputs: sorted ``key<TAB>count`` text files, whole or sharded."""

from lexicount.sinks.counts_text import (
    count_lines,
    hashed_shard_sizes,
    read_count_files,
    read_counts_text,
    refuse_existing,
    sort_within_shards,
    write_counts_text,
    write_hashed_shards,
    write_routed_shards,
    write_single_file,
)

__all__ = [
    "count_lines",
    "hashed_shard_sizes",
    "read_count_files",
    "read_counts_text",
    "refuse_existing",
    "sort_within_shards",
    "write_counts_text",
    "write_hashed_shards",
    "write_routed_shards",
    "write_single_file",
]
