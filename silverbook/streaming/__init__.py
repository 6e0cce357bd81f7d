"""Structured Streaming jobs over landed rows, announcements and incoming workbooks."""
