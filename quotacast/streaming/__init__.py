"""Structured Streaming jobs that keep stored tables current as sheets, facts and goal revisions arrive."""
