"""Running word statistics over arriving data with Structured Streaming."""
