"""Input readers and decoders, and job output tables."""
