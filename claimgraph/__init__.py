"""claimgraph: claims ingestion, profiling and provider-graph analytics on Spark."""
