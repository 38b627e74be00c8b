"""Generic, skew-tolerant DataFrame operators with no filing-specific logic."""
