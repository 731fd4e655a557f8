"""Read-only reports on each layer. Every function takes DataFrames and returns one."""
