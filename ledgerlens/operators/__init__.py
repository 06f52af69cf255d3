"""DataFrame -> DataFrame operators over scanner events and master data."""
