"""DataFrame-to-DataFrame operators, grouped by the entity they analyse."""
