"""Table schemas, readers, writers and payload parsers."""
