"""Data lake zones and their readers and writers."""
