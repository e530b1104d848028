"""Data sketches, sampling, weighting and confidence intervals."""
