"""Reading and writing tables: raw sources, Bronze, the catalog and sinks."""
