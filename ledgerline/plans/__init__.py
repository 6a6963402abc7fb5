"""Jobs that read a table folder and run operators, plus versioned outputs."""
