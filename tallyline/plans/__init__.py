"""The daily pipeline and its jobs, which read the input tables, apply the operators and write outputs."""
