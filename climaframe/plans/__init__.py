"""Jobs: read a folder of tables, run one analysis end to end, optionally write the result."""
