"""Silver and gold loads from the yearly files, and refreshes of downstream tables."""
