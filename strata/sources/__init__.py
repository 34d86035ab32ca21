"""Sources: the raw CSV landing folder, landed-row tables and contract tables."""
