"""The three core jobs: exit-lane usage, speed radar and segment averages."""
