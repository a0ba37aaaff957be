"""Named queries over tables, and path-to-path jobs."""
