"""Reports implemented as DataFrame transformations that work on both stored tables and raw history."""
