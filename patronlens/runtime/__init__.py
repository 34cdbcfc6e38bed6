"""How jobs use the cluster: the session, the shared working folder, caching and concurrent actions."""
