"""Reports kept current while engagement and loan rows arrive as streams."""
