"""Column-level building blocks: strict text parsing, validity rules, money and time helpers."""
