"""DataFrame steps: document status, table reading, code mapping, acquisition and exact ordering."""
