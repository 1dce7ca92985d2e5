"""Column-level building blocks: decoding, labelling rules and time helpers."""
