"""I/O for stored tables, text folders, scratch space and the quote service."""
