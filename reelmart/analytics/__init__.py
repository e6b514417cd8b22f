"""Read-only analyses of clean ratings and the movie dimension."""
