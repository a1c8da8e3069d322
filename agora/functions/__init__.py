"""Column functions: vote direction parsing, ranking keys, names, links and text."""
