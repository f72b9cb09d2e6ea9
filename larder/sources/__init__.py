"""Data I/O: declared schemas, delivered files, stored releases and intermediate results."""
