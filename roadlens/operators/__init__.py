"""DataFrame operators over position reports."""
