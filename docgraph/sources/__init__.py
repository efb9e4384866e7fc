"""Message feeds: reading topic tables, decoding documents, quarantining rejects, publishing."""
