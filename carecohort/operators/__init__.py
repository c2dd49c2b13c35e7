"""DataFrame -> DataFrame operators over patient and fill tables."""
