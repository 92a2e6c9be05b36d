"""I/O for input feeds, file formats, stored tables, the data lake and its archive."""
