"""Reports kept current while facts arrive as a stream."""
