"""Rankings of candidates and schools."""
