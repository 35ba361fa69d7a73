"""Jobs: read the tables of a folder, run the operators, and (for sinks) write results."""
