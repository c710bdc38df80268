"""Standard weather reports, computed from typed rows or directly from the raw replica."""
