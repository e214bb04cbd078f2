"""DataFrame-to-DataFrame operators.  Each works on a table or on a stream."""
