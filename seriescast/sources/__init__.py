"""Schema definitions, readers, raw file parsers and output tables."""
