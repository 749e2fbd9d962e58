"""End-to-end jobs: replay landed runs into the stored table, previews, incremental loads and merges."""
