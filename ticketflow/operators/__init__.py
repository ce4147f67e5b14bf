"""DataFrame -> DataFrame operators over topic records, tickets and logs."""
