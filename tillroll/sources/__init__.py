"""I/O for invoice files, the warehouse, databases and scratch storage."""
