"""DataFrame -> DataFrame operators; each works on tables and, where stated, on streams."""
