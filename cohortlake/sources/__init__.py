"""Reading delivered tables and publishing stored layer tables."""
