"""Storage layer: data lake catalog tables and scratch space for intermediate results."""
