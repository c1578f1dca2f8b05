"""Input readers, output writers and persistence of intermediate results on shared storage."""
