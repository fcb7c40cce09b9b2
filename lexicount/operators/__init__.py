"""DataFrame-to-DataFrame operators of word-frequency analytics."""
