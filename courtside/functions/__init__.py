"""Column builders: season labels, league labels, display text, cleaning."""
