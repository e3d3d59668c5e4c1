"""Jobs that compose the operators and write the layers, and the query
entry points that run them over a snapshot folder of tables."""
