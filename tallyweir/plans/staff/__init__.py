"""Staff: rosters, resignations and headcounts."""
