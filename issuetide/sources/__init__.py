"""Table readers and the paged issue search source."""
