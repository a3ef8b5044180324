"""DataFrame-to-DataFrame operators: index, matching, ranking, highlighting, catalog, reports."""
