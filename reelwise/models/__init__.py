"""Models trained iteratively on the rating matrix."""
