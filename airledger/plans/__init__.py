"""Jobs that read sources, apply operators, validate, and write tables. All are safe to rerun."""
