"""Build and analyze the graph of replies between radios."""
