"""Jobs and reports, one function per result table."""
