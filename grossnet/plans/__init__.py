"""Jobs that write tables: loading, stamping, the stored waterfall, refreshes and report packs."""
