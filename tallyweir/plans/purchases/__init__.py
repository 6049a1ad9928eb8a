"""Purchase pipelines: running and windowed totals, rollups and materialised totals."""
