"""Column expressions shared by the operators: decoding, parsing, time, checks."""
