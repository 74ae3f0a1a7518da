"""End-to-end pipelines that load landed inputs into the warehouse and build the fraud report."""
