"""Storage I/O for the feed, the data lake, external databases and scratch space."""
