"""DataFrame → DataFrame operators over log lines, topic messages and landed rows."""
