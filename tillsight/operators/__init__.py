"""DataFrame-to-DataFrame operators. Aggregating operators take a ``by`` list of key columns."""
