"""Writers: versioned snapshot tables and per-file text and zip exports."""
