"""Multi-step batch jobs that update a warehouse or publish data from it."""
