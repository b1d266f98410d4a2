"""Structured Streaming jobs over the page crawl."""
