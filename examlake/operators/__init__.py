"""Generic, skew-resistant DataFrame operators with no exam-specific logic."""
