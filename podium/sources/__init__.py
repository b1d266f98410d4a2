"""Table schemas, reads, writes and views over the page crawl."""
