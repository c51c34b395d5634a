"""Sources for reading input tables from files, databases or DataFrames."""
