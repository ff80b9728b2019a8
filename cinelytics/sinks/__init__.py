"""Writers: text reports, partitioned tables and keyed-table merges."""
