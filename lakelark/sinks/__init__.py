"""Writers: dated lake snapshots, numbered batches, control tables and the warehouse."""
