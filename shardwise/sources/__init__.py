"""Reading and writing tables: raw shards, staging, feature tables, metric stores."""
