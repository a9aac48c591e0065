"""DataFrame transforms: command cleaning, the per-session replay and the keyed views over it."""
