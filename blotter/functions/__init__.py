"""Column expressions: blank tests, text parsers, per-cell rules, labels, calendar keys."""
