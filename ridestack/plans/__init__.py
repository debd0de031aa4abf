"""Multi-step jobs: build silver, build gold, refresh late partitions, run the daily flow."""
