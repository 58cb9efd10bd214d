"""Native Column expressions used by the trip operators."""
