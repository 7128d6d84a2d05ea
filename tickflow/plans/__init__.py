"""Jobs composed from operators and connectors, and the named queries over a data folder."""
