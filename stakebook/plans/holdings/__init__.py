"""Manager holdings: as filed, after amendments, and over time."""
