"""End-to-end jobs over named tables of a data folder, one module per domain."""
