"""Engineering metrics that supplement the two data marts."""
