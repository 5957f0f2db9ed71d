"""Data I/O: schema definitions, trip files, stored tables and the model store."""
