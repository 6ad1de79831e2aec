"""Job plans that combine reads, operators and writes: harvest and refresh."""
