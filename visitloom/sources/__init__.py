"""I/O for input tables and results: schemas, stores, chunks, CSV and workspaces."""
