"""Distance-based searches over points that avoid an all-pairs comparison."""
