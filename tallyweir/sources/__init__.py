"""Sources: stored tables, line layouts, feeds, text files and CSV-backed temporary views."""
