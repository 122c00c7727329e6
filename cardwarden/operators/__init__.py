"""DataFrame-to-DataFrame operators: extraction, history, enrichment, sequences, rules."""
