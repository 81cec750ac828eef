"""State persisted in a table store, and its incremental updates. Refresh and streaming jobs decide when to commit."""
