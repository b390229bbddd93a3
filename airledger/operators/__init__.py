"""DataFrame-to-DataFrame operators. They are independent of input location and do not write tables."""
