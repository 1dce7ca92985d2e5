"""DataFrame-to-DataFrame operators. None of them collects data or sets a master."""
