"""End-to-end plans: detection over interactions, and the named jobs over stored tables."""
