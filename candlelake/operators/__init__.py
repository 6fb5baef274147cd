"""DataFrame-to-DataFrame operators over instruments, bars and feeds."""
