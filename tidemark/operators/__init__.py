"""DataFrame-to-DataFrame operators; I/O stays at the edges in ``sources``."""
