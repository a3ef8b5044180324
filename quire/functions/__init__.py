"""Column-level helpers: text clean-up, file names, paths, metadata JSON, analysis."""
