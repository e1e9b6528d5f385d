"""The named jobs: reports, sales analytics, stock, prices, audits, ingest."""
