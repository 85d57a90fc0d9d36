"""Column-expression helpers: JSON records, whole numbers, time labels, word rules."""
