"""Writers: files, relational tables, key-value and wide-column stores, topics.

Every writer is idempotent per batch id, so a retried or replayed batch
leaves the target as a single successful write would.
"""
