"""Column functions. All except `chains` take and return SQL expression strings."""
